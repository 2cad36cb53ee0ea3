"""Brute-force reference implementations of the corpus reports over (doc_id, text) rows."""

import math
import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, groupby

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered_bytes(texts, window):
    """Return a mask for each text marking the bytes covered by a window that occurs more than once."""
    counts = Counter(
        hash(data[pos : pos + window])
        for data in texts
        for pos in range(len(data) - window + 1)
    )
    masks = []
    for data in texts:
        mask, covered_end = [], 0
        for pos in range(len(data)):
            if pos + window <= len(data) and counts[hash(data[pos : pos + window])] > 1:
                covered_end = pos + window
            mask.append(pos < covered_end)
        masks.append(mask)
    return masks


def repeated_runs(texts, window, token_pattern=rb"\S+", keep_first=False):
    """Yield each text's maximal [start, end] byte spans covered by duplicate token n-grams.

    With ``keep_first``, the first occurrence of an n-gram does not count as a duplicate.
    """
    ngrams_by_text = []
    for data in texts:
        matches = list(re.finditer(token_pattern, data, re.DOTALL))
        tokens = tuple(match[0] for match in matches)
        spans = enumerate(zip(matches, matches[window - 1 :], strict=False))
        ngrams_by_text.append(
            [
                (hash(tokens[i : i + window]), first.start(), last.end())
                for i, (first, last) in spans
            ]
        )
    counts = Counter(
        ngram_hash for ngrams in ngrams_by_text for ngram_hash, _, _ in ngrams
    )
    seen = set()
    for ngrams in ngrams_by_text:
        runs = []
        for ngram_hash, start, end in ngrams:
            if ngram_hash in seen if keep_first else counts[ngram_hash] > 1:
                runs.append(
                    [runs.pop()[0] if runs and start <= runs[-1][1] else start, end]
                )
            seen.add(ngram_hash)
        yield runs


def repeat_report(rows, window=400):
    texts = [(text or "").encode() for _, text in rows]
    results = zip(
        rows, texts, covered_bytes(texts, window), repeated_runs(texts, 51), strict=True
    )
    for (doc_id, _), data, mask, passages in results:
        deduped = bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )
        byte_stats = (
            len(data),
            sum(mask),
            sum(removed for removed, _ in groupby(mask)),
            sha256(deduped).hexdigest(),
        )
        yield doc_id, *byte_stats, len(passages), sum(
            end - start for start, end in passages
        )


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def classes(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def simhash_report(rows):
    doc_hashes = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    hashes = [simhash for _, simhash in doc_hashes]
    components = classes(hashes, near_pairs(hashes, 3))
    for doc_id, simhash in doc_hashes:
        ids = [
            other_id
            for other_id, value in doc_hashes
            if value in components[simhash] and other_id is not None
        ]
        yield doc_id, f"{simhash:016x}", min(ids, default=None)


def text_counts(text):
    words = WORD.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def _digits(found):
    return [int(digit) for digit in re.findall("[0-9]", found)]


def _is_card(found, lengths=range(16, 20)):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(_digits(found)))
    )
    return len(_digits(found)) in lengths and luhn_sum % 10 == 0


def _is_iban(found):
    iban = found.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _is_high_entropy(found):
    entropy = -sum(
        count / len(found) * math.log2(count / len(found))
        for count in Counter(found).values()
    )
    return _digits(found) and re.search("[A-Za-z]", found) and entropy >= 3


_PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 8 <= len(_digits(found)) <= 15,
    ),
}
_VALID_SSN = re.compile("(?!000|666|9|.*-00-|.*-0000)")
_SERIAL_KEYWORDS = "order invoice serial tracking isbn"
# (pattern, validator, base score, positive keywords, negative keywords) for the PII types the test texts can contain.
_CONTEXTUAL_DETECTORS = {
    "iban": (
        r"(?<![^\W_])[A-Z]{2}\d\d( ?[A-Z\d]{4}){2,7}( ?[A-Z\d]{1,3})?(?![^\W_])",
        _is_iban,
        8,
        "iban",
        "",
    ),
    "short_card": (
        _PII_DETECTORS["card"][0],
        lambda found: _is_card(found, range(13, 16)),
        3,
        "card carte",
        _SERIAL_KEYWORDS,
    ),
    "ssn": (
        r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
        _VALID_SSN.match,
        3,
        "ssn",
        _SERIAL_KEYWORDS,
    ),
    "secret": (r"[\w+/-]{20,}={0,2}", _is_high_entropy, 4, "token", "commit"),
}


def _find_contextual_spans(
    text, kind, pattern, is_valid, base_score, positive_words, negative_words
):
    matches = list(re.finditer(pattern, text, re.ASCII))
    ends = [0, *(match.end() for match in matches)]
    starts = [*(match.start() for match in matches[1:]), len(text)]
    for match, prev_end, next_start in zip(matches, ends, starts, strict=False):
        context = f"{text[prev_end : match.start()][-40:]} {text[match.end() : next_start][:40]}"
        words = set(re.findall(r"[^\W\d_]+", context.lower()))
        score = (
            base_score
            + 3 * bool(words & set(positive_words.split()))
            - 2 * bool(words & set(negative_words.split()))
        )
        if score >= 5 and is_valid(match[0]):
            yield f"{kind}:{match.start()}:{match.end()}"


def personal_data_report(rows):
    for doc_id, text in rows:
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in _PII_DETECTORS.items()
        ]
        base = [span for spans in spans_by_kind for span in spans]
        contextual = [
            span
            for kind, rule in _CONTEXTUAL_DETECTORS.items()
            for span in _find_contextual_spans(text or "", kind, *rule)
        ]
        yield doc_id, *map(len, spans_by_kind), sha256(
            ",".join(base).encode()
        ).hexdigest(), ",".join(base + contextual)


def line_removal_report(rows):
    """Yield (doc_id, n_removed_lines, depleted, kept) for each (doc_id, text, host) row."""

    def normalize_lines(text):
        normalized = (
            " ".join(WORD.findall(line))
            for line in re.sub("[1-9]", "0", (text or "").lower()).split("\n")
        )
        return list(filter(None, normalized))

    distinct_docs = {(host, text) for _, text, host in rows if normalize_lines(text)}
    doc_counts = Counter(host for host, _ in distinct_docs)
    doc_freq = Counter(
        (host, line)
        for host, text in distinct_docs
        for line in set(normalize_lines(text))
    )
    for doc_id, text, host in rows:
        removed = [
            line
            for line in normalize_lines(text)
            if doc_freq[host, line] > max(10, min(100, doc_counts[host] / 100))
        ]
        depleted = 4 * len("".join(removed)) > 3 * len("".join(normalize_lines(text)))
        yield doc_id, len(removed), depleted, not depleted and not text_counts(text)[-1]


def archive_report(rows):
    """Yield the expected WARC round-trip report for (page_id, html) rows. Page IDs must be unique."""
    first_id_by_payload = {}
    for page_id, html in sorted(rows):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), sha256(payload).hexdigest(), *record
