"""Readers and writers: shop tables, SQL export dumps, published namespaces."""
