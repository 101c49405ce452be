"""Save models to a directory and load them back."""

import dataclasses
import importlib
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from distillframe.models.base import Model
from distillframe.sources.store import Output

SomeModel = TypeVar("SomeModel", bound=Model)


def resolve_model_class(name: str) -> type[Model]:
    """Import a model class by its fully qualified name, such as `distillframe.models.lead.LeadSentences`."""
    module_name, _, class_name = name.rpartition(".")
    model_class = (
        getattr(importlib.import_module(module_name), class_name, None)
        if module_name
        else None
    )
    if not (isinstance(model_class, type) and issubclass(model_class, Model)):
        raise ValueError(f"{name} is not a model class")
    return model_class


def save_model(spark: SparkSession, model: Model, path: str, **notes) -> None:
    """Atomically overwrite the model at `path`, writing DataFrame fields as Parquet and other fields as JSON."""
    fields = {
        field.name: getattr(model, field.name) for field in dataclasses.fields(model)
    }
    tables = {
        name: value for name, value in fields.items() if isinstance(value, DataFrame)
    }
    with Output(spark, path).writing(
        model=f"{type(model).__module__}.{type(model).__qualname__}",
        settings={name: value for name, value in fields.items() if name not in tables},
        schemas={name: table.schema.jsonValue() for name, table in tables.items()},
        **notes,
    ) as output_dir:
        for name, table in tables.items():
            table.write.parquet(f"{output_dir}/{name}")


def load_model(
    spark: SparkSession, path: str, expected_class: type[SomeModel] = Model
) -> SomeModel:
    """Load the latest model at `path`, which must be an `expected_class`. Raise `FileNotFoundError` if none exists."""
    manifest = Output(spark, path).current()
    model_class = resolve_model_class(manifest.notes["model"])
    if not issubclass(model_class, expected_class):
        raise TypeError(
            f"{path} holds a {model_class.__name__}, but a {expected_class.__name__} is needed"
        )
    tables = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{manifest.parts[0]}/{name}"
        )
        for name, schema in manifest.notes["schemas"].items()
    }
    return model_class(**manifest.notes["settings"], **tables)


def save_and_reload(
    spark: SparkSession, model: SomeModel, path: str, **notes
) -> SomeModel:
    """Save a model and return the reloaded copy, whose lineage no longer includes the training data."""
    save_model(spark, model, path, **notes)
    return load_model(spark, path, type(model))
