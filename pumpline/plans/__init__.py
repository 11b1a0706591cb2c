"""End-to-end jobs: prepare, validate and model, and the stage tables between them."""
