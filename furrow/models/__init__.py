"""Yield models: fitting, scoring, evaluation and storage."""
