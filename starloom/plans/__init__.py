"""Load plans: feeds to shop tables, feeds to star schema, and shop to star schema."""
