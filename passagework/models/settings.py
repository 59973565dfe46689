"""JSON serialization and deserialization for models, index definitions and chains."""

import dataclasses
import importlib
import json


class Recordable:
    """Marker for module-level dataclasses whose fields are JSON values, tuples or other serializable configs."""


def to_json(config: Recordable) -> str:
    """Serialize a config's class name and fields to JSON."""
    return json.dumps(config, default=_describe, sort_keys=True, ensure_ascii=False)


def from_json(text: str):
    """Deserialize the output of `to_json`. Only subclasses of `Recordable` are instantiated."""
    return json.loads(text, object_hook=_rebuild)


def _describe(value: object) -> dict:
    cls = type(value)
    if (
        not (isinstance(value, Recordable) and dataclasses.is_dataclass(value))
        or "." in cls.__qualname__
    ):
        raise TypeError(
            f"{cls.__qualname__} cannot be recorded: make it a module-level Recordable dataclass"
        )
    settings = {
        field.name: getattr(value, field.name) for field in dataclasses.fields(value)
    }
    return {"class": f"{cls.__module__}.{cls.__name__}", **settings}


def _rebuild(described: dict):
    if "class" not in described:
        return described
    module_name, _, class_name = described.pop("class").rpartition(".")
    cls = getattr(importlib.import_module(module_name), class_name)
    if not (isinstance(cls, type) and issubclass(cls, Recordable)):
        raise TypeError(f"{module_name}.{class_name} is not a Recordable class")
    return cls(**{field: _frozen(value) for field, value in described.items()})


def _frozen(value):
    return tuple(map(_frozen, value)) if isinstance(value, list) else value
