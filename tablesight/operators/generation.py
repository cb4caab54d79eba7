"""Language-model stages in batch: a caller-supplied model runs on the executors
over a table of prompts, and every prompt gets a completion or an error.

A model is any callable that takes a list of prompts and returns a list of
completions (one per prompt); it may raise. It is called per Arrow batch inside
``mapInPandas``, so heavy models should be loaded lazily and cached per worker.
Completions are written out (checkpointed) before they are reused, because
recomputing a DataFrame would call the model again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Model = Callable[[list[str]], list[str]]

SUMMARY_MARKER = "Summary:"
MIN_SUMMARY_CHARS = 100


def extractive_model(prompts: list[str]) -> list[str]:
    """A deterministic offline stand-in for a language model.

    It answers with all informative lines of the prompt's context (the lines
    after the first blank line, bullet marks removed), prefixed by the summary
    marker. It exercises the data flow -- prompts, failures, retries, markers --
    not answer quality. An empty prompt is an error, as with a real model.
    """
    out = []
    for prompt in prompts:
        if prompt is None or not prompt.strip():
            raise ValueError("empty prompt")
        parts = prompt.split("\n\n", 1)
        body = parts[1] if len(parts) > 1 else parts[0]
        lines = [re.sub(r"^[-*]\s*", "", ln).strip() for ln in body.splitlines()]
        lines = [ln for ln in lines if ln]
        out.append(f"{SUMMARY_MARKER} " + " ".join(lines))
    return out


# Words of a question and the SQL aggregate they ask for; the first found counts.
AGGREGATE_WORDS = (("how many", "count"), ("median", "median"), ("average", "avg"), ("mean", "avg"), ("total", "sum"),
                   ("sum", "sum"), ("highest", "max"), ("largest", "max"), ("last", "max"), ("lowest", "min"),
                   ("first", "min"))


def keyword_sql_model(prompts: list[str]) -> list[str]:
    """An offline stand-in for a model that writes SQL.

    It reads the prompt's column lines (``- name: type``) and its question, and
    aggregates the first column that the question names, grouped by a column named
    after 'by', 'per' or 'each'. It gives no SQL when it finds no aggregate."""
    out = []
    for prompt in prompts:
        context, _, question = prompt.rpartition("Question: ")
        question = " ".join(question.lower().replace("_", " ").split())
        named = {name: name.replace("_", " ").lower() for name in re.findall(r"^- (\w+)", context, re.M)}
        group = next((n for n, words in named.items() if re.search(rf"\b(by|per|each) {re.escape(words)}\b", question)), None)
        measure = next((n for n, words in named.items() if n != group and re.search(rf"\b{re.escape(words)}\b", question)), None)
        aggregate = next((a for words, a in AGGREGATE_WORDS if re.search(rf"\b{words}\b", question)), None)
        if aggregate is None or (measure is None and aggregate != "count"):
            out.append("")
            continue
        missing = f" WHERE {measure} IS NULL" if aggregate == "count" and measure and "missing" in question else ""
        value = f"{aggregate}({'*' if missing or not measure else measure}) AS answer FROM data{missing}"
        out.append(f"SELECT {group}, {value} GROUP BY {group} ORDER BY {group}" if group else f"SELECT {value}")
    return out


def _run_model(model: Model, prompt_col: str, key_cols: Sequence[str], batch_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            prompts = pdf[prompt_col].tolist()
            completions: list[str | None] = [None] * len(prompts)
            errors: list[str | None] = [None] * len(prompts)
            for start in range(0, len(prompts), batch_size):
                chunk = prompts[start:start + batch_size]
                try:
                    res = list(model(chunk))
                    if len(res) != len(chunk):
                        raise ValueError(f"model returned {len(res)} completions for {len(chunk)} prompts")
                    completions[start:start + len(chunk)] = res
                except Exception:
                    for i, prompt in enumerate(chunk):      # isolate the failing prompts
                        try:
                            completions[start + i] = list(model([prompt]))[0]
                        except Exception as exc:
                            errors[start + i] = f"{type(exc).__name__}: {exc}"
            out = pdf[list(key_cols)].copy()
            out["completion"] = completions
            out["error"] = errors
            yield out
    return run


def generate(df: DataFrame, prompt_col: str, model: Model, key_cols: Sequence[str],
             batch_size: int = 16) -> DataFrame:
    """key_cols..., completion, error -- one row per input row; a failed call
    gives a NULL completion and the error text instead of failing the job."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join([f"`{k}` {fields[k]}" for k in key_cols] + ["completion string", "error string"])
    src = df.select(*key_cols, prompt_col) if prompt_col not in key_cols else df.select(*key_cols)
    return src.mapInPandas(_run_model(model, prompt_col, key_cols, batch_size), schema)


LEDGER_SCHEMA = "digest string, completion string, error string"
ROUND_PROMPTS = 20_000


def generate_once(df: DataFrame, prompt_col: str, model: Model, key_cols: Sequence[str], ledger: str,
                  batch_size: int = 16, round_prompts: int = ROUND_PROMPTS) -> DataFrame:
    """As :func:`generate`, but each different prompt is asked once, and its completion kept in the table ``ledger``.

    The prompts go in rounds that are stored one by one. A job that broke off, or a
    later one, asks only for prompts that have no completion yet; a failed call is
    tried again by the next job. A NULL prompt is not asked."""
    from tablesight.session import cut_lineage, path_exists

    spark = df.sparkSession
    stored = lambda: (spark.read.schema(LEDGER_SCHEMA).parquet(ledger) if path_exists(spark, ledger)
                      else spark.createDataFrame([], LEDGER_SCHEMA))
    asked = df.withColumn("__digest", F.sha2(F.col(prompt_col), 256))
    new = (asked.where("__digest is not null").select(F.col("__digest").alias("digest"), F.col(prompt_col).alias("prompt"))
           .dropDuplicates(["digest"]).join(stored().where("error is null"), "digest", "left_anti"))
    new = cut_lineage(new)
    rounds = -(-new.count() // round_prompts)
    for i in range(rounds):
        part = new.where(F.pmod(F.xxhash64("digest"), F.lit(rounds)) == i)
        generate(part, "prompt", model, ["digest"], batch_size).write.mode("append").parquet(ledger)
    # A completion wins over the errors of earlier attempts.
    last = stored().groupBy("digest").agg(F.max("completion").alias("completion"), F.max("error").alias("error"))
    last = last.select(F.col("digest").alias("__digest"), "completion", F.when(F.col("completion").isNull(), F.col("error")).alias("error"))
    return asked.join(last, "__digest", "left").select(*key_cols, "completion", "error")


def after_marker(text: Column, marker: str = SUMMARY_MARKER) -> Column:
    """The text after the last exact ``marker``, trimmed; all of it without one."""
    return F.trim(F.when(text.contains(marker), F.substring_index(text, marker, -1)).otherwise(text))


def generate_with_retry(df: DataFrame, prompt_col: str, retry_prompt_col: str, model: Model,
                        key_cols: Sequence[str], min_chars: int = MIN_SUMMARY_CHARS) -> DataFrame:
    """Generate, keep the text after the summary marker, and ask once more (with
    the retry prompt) for rows whose text is shorter than ``min_chars``.
    Returns key_cols..., text, attempts, error."""
    from tablesight.session import cut_lineage

    first = cut_lineage(generate(df, prompt_col, model, key_cols)
                        .withColumn("text", after_marker(F.col("completion"))))
    short = first.where(F.coalesce(F.length("text"), F.lit(0)) < min_chars).select(*key_cols)
    retry_in = df.join(short, list(key_cols), "left_semi")
    second = (generate(retry_in, retry_prompt_col, model, key_cols)
              .select(*key_cols, after_marker(F.col("completion")).alias("text2"), F.col("error").alias("error2")))
    merged = first.join(second, list(key_cols), "left")
    return merged.select(*key_cols,
                         F.coalesce(F.col("text2"), F.col("text")).alias("text"),
                         F.when(F.col("text2").isNotNull() | F.col("error2").isNotNull(), 2).otherwise(1).alias("attempts"),
                         F.coalesce(F.col("error2"), F.col("error")).alias("error"))
