"""Readers and writers for landing files, master data, the warehouse and reporting databases."""
