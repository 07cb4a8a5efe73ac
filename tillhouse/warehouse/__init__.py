"""Jobs that create, load and publish the star schema."""
