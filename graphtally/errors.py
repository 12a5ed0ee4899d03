"""Exceptions raised by the library."""


class NotConverged(RuntimeError):
    """Raised when an iterative job reaches its iteration limit, to avoid returning a partial result."""


class OutOfOrder(RuntimeError):
    """Raised when a stream that requires ordered input receives late rows, to avoid silently dropping them."""
