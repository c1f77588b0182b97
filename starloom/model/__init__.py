"""Schema definitions for the feeds, the shop tables and the star schema."""
