"""DataFrame -> DataFrame operators, shared by batch plans and streaming jobs."""
