"""Custom exceptions raised by jobs."""


class InvalidInputError(ValueError):
    """Raised when input conflicts with previously received data, or in strict mode instead of quarantining it."""
