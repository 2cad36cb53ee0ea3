"""SQL expression builders for arrays of spans within one text. All are subquadratic in the number of spans."""

from ledgerloom.functions.sql import let, struct_of


def prefix_sums(numbers: str) -> str:
    """Build SQL for the inclusive prefix sums of a non-empty int array, doubling the stride on each pass."""
    passes = "sequence(0, cast(log2(size(terms)) AS int))"
    scan_step = "transform(sums, (own, place) -> own + coalesce(get(sums, place - shiftleft(1, reach)), 0))"
    return let(
        "terms", numbers, f"aggregate({passes}, terms, (sums, reach) -> {scan_step})"
    )


def merge_spans(spans: str, *extra_fields: str) -> str:
    """Build SQL that sorts and merges spans (start, end, ...), keeping ``extra_fields`` from each group's first span.

    With starts and ends sorted separately, a merged span ends exactly where the next start exceeds the current end.
    """
    first_spans = (
        "filter(by_start, (span, place) -> place = 0 OR span.start > ends[place - 1])"
    )
    merged_ends = "filter(ends, (stop, place) -> coalesce(get(by_start, place + 1).start > stop, true))"
    merged_span = struct_of(
        start="span.start",
        end="stop",
        **{name: f"span.{name}" for name in extra_fields},
    )
    merged_spans = (
        f"zip_with({first_spans}, {merged_ends}, (span, stop) -> {merged_span})"
    )
    return let(
        "by_start",
        f"sort_array({spans})",
        let("ends", "sort_array(by_start.end)", merged_spans),
    )


def around(text: str, spans: str) -> str:
    """Build SQL for the ``n + 1`` text segments around ``n`` sorted, disjoint byte spans, without validating UTF-8."""
    start = "coalesce(get(cuts, place - 1).end, 0)"
    end = "coalesce(get(cuts, place).start, length(octets))"
    segment = f"cast(substring(octets, {start} + 1, {end} - {start}) AS string)"
    segments = f"transform(sequence(0, size(cuts)), place -> {segment})"
    return let("octets", f"cast({text} AS binary)", let("cuts", spans, segments))
