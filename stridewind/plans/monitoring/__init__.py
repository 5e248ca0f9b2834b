"""Stateful streaming jobs that monitor wearers, weather stations and feed health."""
