"""Business reports over the star schema and the live metrics table."""
