"""Parse JSON job options into the types declared in the job's signature."""

import dataclasses
import inspect
import re
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from fleetscope.functions.times import as_utc
from fleetscope.validation import InvalidOptions, require

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def parse_options(
    target: Callable, raw_options: Mapping[str, object]
) -> dict[str, object]:
    """Parse options for a function or dataclass, reporting all validation errors at once."""
    parameters = inspect.signature(target).parameters
    options, errors = {}, []
    for name, value in raw_options.items():
        try:
            require({"is not an option": name in parameters})
            options[name] = _convert(value, parameters[name].annotation)
        except InvalidOptions as error:
            errors += [f"{name}: {message}" for message in error.problems]
        except (TypeError, ValueError) as error:
            errors.append(f"{name}: {error}")
    if errors:
        raise InvalidOptions(errors)
    return options


def parse_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or ``now``. Timestamps without an offset are treated as UTC."""
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``15m`` or ``1.5d``."""
    match = re.fullmatch(rf"(\d+(?:\.\d+)?)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise ValueError(f"{text!r} is not a duration such as 30s, 15m or 1d")
    return timedelta(**{_DURATION_UNITS[match[2]]: float(match[1])})


def _convert(value: object, target_type: type) -> object:
    origin = typing.get_origin(target_type)
    type_args = typing.get_args(target_type)
    if origin is types.UnionType:
        return None if value is None else _convert(value, type_args[0])
    if origin is Sequence:
        items = value if isinstance(value, list) else [value]
        return tuple(_convert(item, type_args[0]) for item in items)
    if origin is Mapping:
        return {
            key: _convert(item, type_args[1])
            for key, item in _require_type(value, dict).items()
        }
    if dataclasses.is_dataclass(target_type):
        return target_type(**parse_options(target_type, _require_type(value, dict)))
    if target_type is datetime:
        return parse_time(_require_type(value, str))
    if target_type is timedelta:
        return parse_duration(_require_type(value, str))
    allowed_types = {float: (float, int), str: (str, int)}.get(
        target_type, (target_type,)
    )
    return target_type(_require_type(value, *allowed_types))


def _require_type(value: object, *allowed_types: type) -> typing.Any:
    if type(value) not in allowed_types:
        raise ValueError(f"{value!r} is not of type {allowed_types[0].__name__}")
    return value
