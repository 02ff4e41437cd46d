"""Trainers, training checkpoints and experiments."""
