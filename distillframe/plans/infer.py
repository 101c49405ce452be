"""The infer job: run the saved student model on JSON requests and write its answers as JSON records."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from distillframe.config import Config
from distillframe.functions.chat import completion
from distillframe.models.base import TextModel
from distillframe.models.saving import load_model
from distillframe.operators.budget import admission
from distillframe.operators.generation import generate
from distillframe.operators.staging import compute_once, materialize, releasing_stages
from distillframe.sources.json_documents import REQUEST_FIELD, parse_documents
from distillframe.sources.quarantine import (
    content_if_rejected,
    quarantine,
    select_rejects,
)
from distillframe.sources.store import PublishedFolder


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests and return `status` and `document` for each `request_id`."""
    return parse_documents(
        requests.select("request_id", "content").distinct(), REQUEST_FIELD
    )


def materialize_parsed_requests(parsed: DataFrame) -> DataFrame:
    """Materialize requests so quarantine and inference share one parse. Only rejected requests keep their content."""
    return materialize(parsed.withColumn("content", content_if_rejected()))


def filter_valid_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("status") == "ok").select("request_id", "document")


def answer_requests(
    requests: DataFrame, student: TextModel, config: Config
) -> DataFrame:
    """Rename `document` to `input` and add the student's `output`, using the teacher's prompt and settings.

    The prompt uses the student's chat format. No input limit applies, but a prompt that exhausts the total
    token budget gets a null output. A model error fails the job.
    """
    tokenizer = config.training.tokenizer or config.prompting.tokenizer
    prompting = replace(
        config.prompting, tokenizer=tokenizer, chat=config.training.chat
    )
    status = admission(col("document"), prompting, limit_input=False)
    checked = compute_once(requests, has_room=status == "ok")
    generated = generate(
        checked,
        "request_id",
        student,
        prompting,
        config.sampling,
        on_error="raise",
        where=col("has_room"),
    )
    answered = generated.withColumn(
        "output", completion(col("generated_text"), col("prompt"))
    )
    return answered.withColumnRenamed("document", "input").drop(
        "has_room", "prompt", "generated_text", "error"
    )


@releasing_stages()
def infer(requests: DataFrame, config: Config) -> DataFrame:
    """Run `final_model` on rows of `request_id` and JSON `content`, then overwrite and return `answers`."""
    spark = requests.sparkSession
    student = load_model(spark, config.paths.final_model, TextModel)
    output = PublishedFolder(spark, config.paths.output("answers"))
    parsed = materialize_parsed_requests(parse_requests(requests))
    quarantine(
        select_rejects(parsed, "request_id"),
        config.paths.quarantine("requests"),
        config.strict,
    )
    records = answer_requests(filter_valid_requests(parsed), student, config).select(
        "request_id", "input", "output"
    )
    with output.writing() as folder:
        records.write.json(folder, ignoreNullFields=False)
    return spark.read.schema(records.schema).json(output.path)
