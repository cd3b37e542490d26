"""Truck inspections at road checkpoints."""
