"""Preparing text for training language models: filtering, deduplication,
mixing and tokenizing document tables too large for one machine.

Every module works on any DataFrame with a text column. Nothing in the shop
reports depends on this subpackage.
"""
