"""Column expressions shared by the operators and jobs."""

from sensorlake.functions.keys import consents, norm, survivor_order

__all__ = ["consents", "norm", "survivor_order"]
