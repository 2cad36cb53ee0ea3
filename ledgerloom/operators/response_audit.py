"""Classify node responses from any ledger family as usable or failed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ledgerloom.functions.json_text import rename_field
from ledgerloom.functions.numbers import whole
from ledgerloom.functions.sql import project
from ledgerloom.sources.documents import split_documents


class UnusableResponse(Exception):
    """Raised in strict mode for a response that would otherwise be quarantined."""


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return one row per document, or per body with no documents, with its ``outcome`` and ``error_code``.

    Outcomes are ok, error, no_result, broken and empty. Only top-level fields are checked,
    so the word "error" in a log message does not count as a failure.
    """
    # Avoid parsing result payloads: only a null result is renamed to a field in the schema.
    marked_body = expr(
        rename_field("body", "result", "null result", if_followed_by="null")
    )
    documents = split_documents(
        responses.withColumn("body", marked_body),
        "struct<error string, `null result` variant>",
    )
    return project(
        project(documents, "*", stated_code="get_json_object(doc.error, '$.code')"),
        *(column for column in responses.columns if column != "body"),
        "position",
        outcome="""CASE WHEN reason IS NOT NULL THEN reason WHEN doc.error IS NOT NULL THEN 'error'
            WHEN doc.`null result` IS NOT NULL THEN 'no_result' ELSE 'ok' END""",
        error_code=f"coalesce({whole('stated_code')}, 0)",
        detail="coalesce(detail, doc.error)",
    )


def require_all_ok(outcomes: DataFrame) -> None:
    """Raise :class:`UnusableResponse` if any outcome is not ok."""
    failure = (
        outcomes.where("outcome <> 'ok'").select("chain", "seq", "outcome").first()
    )
    if failure:
        raise UnusableResponse(
            f"response {failure.seq} of chain {failure.chain}: {failure.outcome}"
        )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the row count and offset range per source, chain, outcome and error code."""
    return outcomes.groupBy("source", "chain", "outcome", "error_code").agg(
        count("*").alias("item_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
