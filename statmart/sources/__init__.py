"""Reading and writing: raw tables, versioned stores, API payloads and landed CSV."""
