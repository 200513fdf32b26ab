"""The sales data mart: six dimensions with surrogate keys, a fact table, and their loads."""
