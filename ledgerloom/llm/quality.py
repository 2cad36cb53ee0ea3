"""Quality filters based on per-document text statistics and per-host boilerplate line detection.

Implemented entirely in Spark SQL. Counting lines shuffles only their hashes; the text is shuffled only if it is
used downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    struct,
    xxhash64,
)

from ledgerloom.functions.sql import let, literal, or_empty, project, struct_of
from ledgerloom.llm.corpus import (
    quoted,
    row_key,
    store,
    text_or_empty,
    make_temp_column_name,
    join_lookup_column,
)

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE_PATTERN = literal(r"[\x20\x09-\x0D]+")
_NON_WHITESPACE_PATTERN = literal(r"[^\x20\x09-\x0D]")
_IRREGULAR_WHITESPACE_PATTERN = literal(r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")
_SYMBOL_PATTERN = literal("[#*$%&|<>]")
_POSITION_MASK = (1 << 32) - 1


def compute_text_counts(text_column: str, *, window_words: int = 5) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for a text, splitting words on ASCII whitespace. Null text yields all zeros.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts the characters in ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by any n-gram of ``window_words`` words that occurs more than once, including its first occurrence.
    """
    lines = rf"filter(split(body, '\n'), line -> line RLIKE {_NON_WHITESPACE_PATTERN})"
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count(body, {_SYMBOL_PATTERN})",
        "n_dup_lines": let("lines", lines, "size(lines) - size(array_distinct(lines))"),
        "n_repeat_words": _count_repeated_words(window_words),
    }
    fields = struct_of(
        **{name: f"cast({count} AS bigint)" for name, count in counts.items()}
    )
    return expr(
        let(
            "body",
            text_or_empty(text_column),
            let(
                "words", f"array_remove(split(body, {_WHITESPACE_PATTERN}), '')", fields
            ),
        )
    )


def _count_repeated_words(ngram_size: int) -> str:
    """Build SQL that counts the words covered by repeated n-grams, counting overlapping words once.

    Sorting makes equal n-grams adjacent. They are first sorted as bigints, with the hash in the high bits and the
    position in the low bits. Only n-grams that share a hash are materialised as strings.
    """
    ngram_words = ", ".join(
        [
            "words[place]",
            *(f"words[place + {offset}]" for offset in range(1, ngram_size)),
        ]
    )
    start_words = f"slice(words, 1, greatest(size(words) - {ngram_size - 1}, 0))"
    keys = f"sort_array(transform({start_words}, (word, place) -> shiftleft(bigint(hash({ngram_words})), 32) | place))"
    shares_hash = " OR ".join(
        f"shiftright(own ^ get(keyed, rank {sign} 1), 32) = 0" for sign in "-+"
    )
    candidates = let(
        "keyed",
        keys,
        f"transform(filter(keyed, (own, rank) -> {shares_hash}), own -> int(own & {_POSITION_MASK}))",
    )
    ngram_struct = struct_of(phrase=f"concat_ws(' ', {ngram_words})", place="place")
    sorted_ngrams = f"sort_array(transform({candidates}, place -> {ngram_struct}))"
    has_duplicate = "own.phrase = get(ranked, rank - 1).phrase OR own.phrase = get(ranked, rank + 1).phrase"
    positions = let(
        "ranked",
        sorted_ngrams,
        f"sort_array(filter(ranked, (own, rank) -> {has_duplicate}).place)",
    )
    new_word_counts = f"transform(places, (place, rank) -> least({ngram_size}, place - get(places, rank - 1)))"
    return let(
        "places",
        positions,
        f"aggregate({new_word_counts}, 0, (total, more) -> total + more)",
    )


def evaluate_quality(
    docs: DataFrame,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_line_documents: int = 10,
    max_line_share: float = 0.01,
    line_documents_ceiling: int = 100,
    min_share_left: float = 0.25,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    out: str = "quality",
) -> DataFrame:
    """Detect boilerplate lines per host and flag documents that are low quality or mostly boilerplate.

    Adds ``out``, a struct with the :func:`compute_text_counts` fields for the original text, plus:

    - ``base_failed``: the text has fewer than ``min_words`` words, or over ``max_repeat_percent`` of them are repeats.
    - ``removed_lines``: zero-based line numbers to pass to :func:`remove_lines`. Lines are compared after
      lowercasing and normalising whitespace and digits. A line is boilerplate if it appears in more than
      ``max_line_documents`` of the host's documents and in more than ``max_line_share`` of them. The share check is
      skipped above ``line_documents_ceiling`` documents, regardless of host size. Blank lines are never removed.
    - ``depleted``: less than ``min_share_left`` of the line characters remain after boilerplate removal.
    - ``kept``: neither ``base_failed`` nor ``depleted`` is true.

    Documents are counted by distinct text, so duplicate rows and exact copies count once and do not inflate line
    frequencies. A value equal to a threshold passes. Rows with a null host are grouped as one separate host.
    Null or empty text has no words and fails. Very long texts are evaluated without truncation.
    """
    key = row_key(id_column, host_column, text_column)
    lines = store(_hash_lines(docs, key, text_column, host_column))
    boilerplate = _find_boilerplate(
        lines, max_line_documents, max_line_share, line_documents_ceiling
    )
    removed_lines = lines.join(boilerplate, ["line", "host"])
    removed_by_doc = removed_lines.groupBy("doc", "doc_chars").agg(
        collect_set(struct("number", "chars")).alias("lines")
    )
    remaining_chars = "aggregate(lines, doc_chars, (total, line) -> total - line.chars)"
    removal_struct = struct_of(
        numbers="sort_array(lines.number)",
        depleted=f"{remaining_chars} < {min_share_left:f} * doc_chars",
    )

    counts_column = make_temp_column_name("counts")
    removal_column = make_temp_column_name("lost")
    # Wrapping the counts in a generator makes Spark evaluate them once before the join, not at every later reference.
    with_counts = docs.withColumn(
        counts_column, explode(array(compute_text_counts(text_column)))
    )
    failed = (
        f"({counts_column}.n_words < {min_words:d} "
        f"OR 100 * {counts_column}.n_repeat_words > {max_repeat_percent:d} * {counts_column}.n_words)"
    )
    depleted = f"coalesce({removal_column}.depleted, false)"
    quality_struct = struct_of(
        **{name: f"{counts_column}.{name}" for name in COUNT_FIELDS},
        base_failed=failed,
        removed_lines=or_empty(f"{removal_column}.numbers"),
        depleted=depleted,
        kept=f"NOT ({failed} OR {depleted})",
    )
    with_removals = join_lookup_column(
        with_counts,
        key,
        project(removed_by_doc, "doc", loss=removal_struct),
        removal_column,
    )
    return with_removals.withColumn(out, expr(quality_struct)).drop(
        counts_column, removal_column
    )


def remove_lines(text_column: str, line_numbers: str) -> Column:
    """Remove the lines listed by the SQL expression ``line_numbers`` from each row's text. Null text stays null."""
    remaining_lines = "transform(array_except(sequence(0, size(all_lines) - 1), gone), number -> all_lines[number])"
    cleaned = let(
        "all_lines",
        rf"split({quoted(text_column)}, '\n')",
        rf"array_join({remaining_lines}, '\n')",
    )
    return expr(
        let(
            "gone",
            line_numbers,
            f"if(size(gone) = 0, {quoted(text_column)}, {cleaned})",
        )
    )


def _hash_lines(
    docs: DataFrame, key: Column, text_column: str, host_column: str
) -> DataFrame:
    """Normalise and hash each line, returning one narrow row per non-blank line."""
    texts = docs.select(
        key.alias("doc"),
        xxhash64(quoted(host_column)).alias("host"),
        expr(text_or_empty(text_column)).alias("text"),
    )
    normalised = f"trim(regexp_replace(raw, {_IRREGULAR_WHITESPACE_PATTERN}, ' '))"
    line_struct = let(
        "plain",
        normalised,
        struct_of(line="xxhash64(plain)", chars="length(plain)", number="number"),
    )
    lines = rf"transform(split(regexp_replace(lower(text), '[1-9]', '0'), '\n'), (raw, number) -> {line_struct})"
    with_lines = project(
        texts, "doc", "host", content="xxhash64(text)", lines=f"explode(array({lines}))"
    )
    with_doc_chars = with_lines.withColumn(
        "doc_chars", expr("aggregate(lines, 0, (total, line) -> total + line.chars)")
    )
    return with_doc_chars.selectExpr(
        "doc", "host", "content", "doc_chars", "inline(lines)"
    ).where("chars > 0")


def _find_boilerplate(
    lines: DataFrame, max_documents: int, max_share: float, documents_ceiling: int
) -> DataFrame:
    """Return the (line, host) pairs above the thresholds. Aggregating by text first reduces skew from hot keys."""
    host_counts = store(
        lines.groupBy("host").agg(count_distinct("content").alias("host_documents"))
    )
    line_counts = lines.groupBy("line", "host").agg(
        count_distinct("content").alias("documents")
    )
    frequent_lines = line_counts.where(col("documents") > max_documents).join(
        host_counts, "host"
    )
    is_boilerplate = (col("documents") / col("host_documents") > max_share) | (
        col("documents") > documents_ceiling
    )
    return store(frequent_lines.where(is_boilerplate).select("line", "host"))
