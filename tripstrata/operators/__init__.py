"""Skew-tolerant DataFrame operators, designed so that no single task has to hold all rows of a hot key."""
