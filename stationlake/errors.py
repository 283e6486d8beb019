"""Errors that abort a job before it publishes any output."""


class DataQualityError(ValueError):
    """The input or result violates a data quality rule and the job cannot recover."""


class PublishConflictError(RuntimeError):
    """Another run published to the same directory first."""


def validate_range(name: str, value: int, low: int, high: int) -> None:
    """Raise ``ValueError`` if the value is outside the inclusive range."""
    if not low <= value <= high:
        raise ValueError(f"{name} must be within {low}-{high}, not {value}")


def validate_choices(name: str, values, allowed) -> None:
    """Raise ``ValueError`` if ``values`` is empty or contains a value not in ``allowed``."""
    if not values or any(value not in allowed for value in values):
        raise ValueError(f"{name} must be among {list(allowed)}, not {list(values)}")
