"""Stage raw feeds as typed records: cleaning, quarantine and data profiling."""
