"""Job option validation, run before any data is read."""

from collections.abc import Collection, Mapping


class InvalidOptions(ValueError):
    """Raised when one or more job options are invalid; ``problems`` lists them all."""

    def __init__(self, problems: list[str]):
        super().__init__("; ".join(problems))
        self.problems = problems


def require(conditions: Mapping[str, object]) -> None:
    """Raise ``InvalidOptions`` with the message of every failed condition."""
    problems = [message for message, is_valid in conditions.items() if not is_valid]
    if problems:
        raise InvalidOptions(problems)


def one_of(name: str, value: object, allowed: Collection) -> dict[str, bool]:
    """Build a condition that checks an option is one of the allowed values."""
    return {f"{name} must be one of {', '.join(map(str, allowed))}": value in allowed}


def within(
    name: str, value: float | None, low: float, high: float | None = None
) -> dict[str, bool]:
    """Build a condition that checks an option is unset or within the inclusive bounds."""
    if high is None:
        return {f"{name} must be at least {low}": value is None or value >= low}
    return {
        f"{name} must be from {low} to {high}": value is None or low <= value <= high
    }
