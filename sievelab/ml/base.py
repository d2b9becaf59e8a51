"""Base class and helpers for pipeline stages: keyword parameters and MLlib persistence."""

from collections.abc import Callable
from typing import Any, ClassVar

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def declare_param(name: str, doc: str, converter: Callable | None = None) -> Param:
    """Create a class-level `Param`. MLlib gives every instance its own copy."""
    return Param(Params._dummy(), name, doc, converter)


def one_of(*allowed: str) -> Callable[[str], str]:
    def validate(value: str) -> str:
        if value not in allowed:
            raise ValueError(f"Choose one of {', '.join(allowed)}.")
        return value

    return validate


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage configured by keyword arguments. Fitted state is stored in params so that it is persisted too."""

    DEFAULTS: ClassVar[dict[str, Any]] = {}

    def __init__(self, **values: Any):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self.setParams(**values)

    def setParams(self, **values: Any) -> "Stage":
        for name, value in values.items():
            self.set(self.getParam(name), value)
        return self

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)
