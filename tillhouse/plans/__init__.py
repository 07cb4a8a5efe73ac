"""Retail business rules as lazy DataFrame transformations, shared by the batch and streaming jobs."""
