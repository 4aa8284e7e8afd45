"""Business rules for each layer as DataFrame transformations, shared by batch loads, streaming jobs and audits."""
