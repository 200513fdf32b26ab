"""Hospital pharmacy database: seeded synthetic data generation and purchase order maintenance."""
