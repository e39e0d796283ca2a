"""The shop reports: each takes a Shop and returns a lazy DataFrame."""
