"""Configuration shared by all jobs, and its YAML loader."""

from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import yaml
from pyspark.sql import SparkSession

from distillframe.functions.chat import ChatFormat
from distillframe.functions.prompts import PromptTemplate
from distillframe.functions.tokenizers import FileTokenizer, SubwordTokenizer
from distillframe.models.base import TextModel
from distillframe.models.lead import LeadSentences
from distillframe.models.saving import resolve_model_class
from distillframe.operators.subwords import TableTokenizer
from distillframe.session import scratch_path
from distillframe.settings import Prompting, Sampling, Training

STUDENTS = ("counts", "extractive")


@dataclass(frozen=True)
class Paths:
    """Input and output paths for the jobs.

    `corpus` and `requests` are glob patterns. Large numbers of small files are better compacted into a Parquet
    table with a `content` column: `corpus_table` also has a `path` column that the glob is matched against, and
    `requests_table` has a `request_id`. The train job reads `summaries`, which may also be a glob of
    external CSV files. The export encodes with the `vocabulary` table unless the student has a tokenizer.
    """

    corpus: str = "data/raw/*.json"
    corpus_table: str | None = None
    requests: str = "data/requests/*.json"
    requests_table: str | None = None
    summaries: str = "data/summaries"
    vocabulary: str = "data/tokenizer_vocab.parquet"
    output_dir: str = "output"

    def output(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    @property
    def final_model(self) -> str:
        return self.output("final_model")

    def quarantine(self, source: str) -> str:
        return self.output(f"quarantine/{source}")


@dataclass(frozen=True)
class Config:
    """All settings for a distillation run.

    `student` is one of `STUDENTS`. `keep_prompt` stores the teacher's full output as the summary
    instead of only its completion. `strict` makes a job fail on a bad file instead of quarantining it.
    """

    paths: Paths = Paths()
    prompting: Prompting = Prompting()
    sampling: Sampling = Sampling()
    training: Training = Training()
    teacher: TextModel = LeadSentences()
    student: str = "counts"
    keep_prompt: bool = False
    strict: bool = False

    def __post_init__(self):
        if self.student not in STUDENTS:
            raise ValueError(
                f"student must be one of {', '.join(STUDENTS)}, not {self.student!r}"
            )


def scratch_config(spark: SparkSession, **settings) -> Config:
    """Build a config for trial runs that writes its outputs to a new scratch directory."""
    scratch_dir = scratch_path(spark, "run")
    paths = replace(
        settings.pop("paths", Paths()),
        summaries=f"{scratch_dir}/summaries",
        output_dir=scratch_dir,
    )
    return Config(paths, **settings)


def load_config(path: str) -> Config:
    """Load a `Config` from a YAML file. Missing keys use their defaults; unknown keys raise `ValueError`."""
    try:
        return _settings_from_mapping(
            Config, yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        )
    except (yaml.YAMLError, ImportError, TypeError, ValueError) as exc:
        raise ValueError(f"Bad configuration in {path}: {exc}") from exc


def _settings_from_mapping(settings_class: type, mapping: dict):
    raw_values = {
        name: value for name, value in dict(mapping).items() if value is not None
    }
    parsed_values = {
        name: _FIELD_PARSERS[name](value)
        for name, value in raw_values.items()
        if name in _FIELD_PARSERS
    }
    return settings_class(**raw_values | parsed_values)


def _parse_model(section: dict) -> TextModel:
    settings = dict(section)
    return resolve_model_class(settings.pop("type", ""))(**settings)


def _parse_tokenizer(setting: str | dict) -> SubwordTokenizer:
    return (
        FileTokenizer(setting)
        if isinstance(setting, str)
        else TableTokenizer(**setting)
    )


_FIELD_PARSERS = {
    "paths": partial(_settings_from_mapping, Paths),
    "prompting": partial(_settings_from_mapping, Prompting),
    "sampling": partial(_settings_from_mapping, Sampling),
    "training": partial(_settings_from_mapping, Training),
    "teacher": _parse_model,
    "template": PromptTemplate.parse,
    "tokenizer": _parse_tokenizer,
    "chat": partial(_settings_from_mapping, ChatFormat),
}
