"""Inputs and outputs: corpus CSV export, scoring requests, the model store and JSON responses."""
