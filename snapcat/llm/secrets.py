"""Passwords, keys and tokens in text, found with one automaton for all rules.

The rules are compiled together into one minimal deterministic automaton that reads the text once, from its end, and tells
at each byte which rules' matches begin there.  From the few bytes where one does, the rule's own automaton gives the
longest match.  As in a usual search, matches of one rule do not overlap and the leftmost comes first.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.llm.automaton import SEPARATOR, compile_rules, longest_match, positions, scan_backward
from snapcat.llm.words import text_slices
from snapcat.llm.work import map_batches, read_table, with_id


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the match or of one of its groups."""

    kind: str
    pattern: str
    least: int
    group: int = 0


#: The first three are the usual signs; the others are formats of well-known services and files.
RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("forge", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
)
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


class SecretScanner:
    """Compiled rules; ``find`` gives the matches in many texts at once."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        parts = [positions(rule.pattern) for rule in rules]
        self.begins = compile_rules(parts, backward=True, anywhere=True)
        self.each = [compile_rules([part], backward=False, anywhere=False) for part in parts]
        self.checks = [re.compile(rule.pattern.encode()) for rule in rules]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Matches as (text, start, rule, end), in this order; places are bytes within the text."""
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        spaced = np.full(len(data) + len(offsets), SEPARATOR, np.uint8)
        spaced[np.arange(len(data)) + row + 1] = data
        first = offsets[:-1] + np.arange(1, len(offsets))
        at, what = scan_backward(self.begins, spaced)
        text = np.searchsorted(first, at, "right") - 1
        view, found = memoryview(spaced), []
        for number, rule in enumerate(self.rules):
            free = 0
            hits = (what >> number) & 1 == 1
            for start, owner in zip(at[hits].tolist(), text[hits].tolist(), strict=True):
                if start < free:
                    continue
                free = longest_match(self.each[number], view, start)
                match = self.checks[number].fullmatch(view, start, free)
                if match and len(match[rule.group]) >= rule.least:
                    base = int(first[owner])
                    found.append((owner, start - base, number, free - base))
        return sorted(found)


def _spans(scanner: SecretScanner, redact: str | None):
    def make(batch: pa.RecordBatch):
        for rows, texts in text_slices(batch, "text"):
            spans: list[list[dict]] = [[] for _ in range(rows.num_rows)]
            clean = {}
            for owner, start, number, end in scanner.find(texts.data, texts.offsets):
                own = texts.data[texts.offsets[owner]:texts.offsets[owner + 1]]
                if owner not in clean:
                    clean[owner] = np.cumsum(np.concatenate(([0], (own & 0xC0) != 0x80)))
                spans[owner].append({"kind": scanner.rules[number].kind, "start": int(clean[owner][start]),
                                     "end": int(clean[owner][end])})
            out = [rows.column(0), pa.array(spans, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]
            if redact is not None:
                old = rows.column(1).to_pylist()
                out.append(pa.array([_without(t, s, redact) if s else t for t, s in zip(old, spans, strict=True)],
                                    pa.string()))
            yield pa.RecordBatch.from_arrays(out, ["id", "spans", "redacted"][:len(out)])

    return make


def _without(text: str, spans: list[dict], mark: str) -> str:
    """The text with each stretch of overlapping spans replaced by the mark."""
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at:span["start"]], mark]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, redact: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every text: ``id`` and ``spans`` of kind, start and end in characters, by start and order of rules.

    With ``redact``, also the text with that mark in place of its secrets, as ``redacted``.  A null or empty text has no
    spans and stays as it is.  Repeated rows stay, other columns are ignored.  Texts are read whole, however long.
    """
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                       _spans(SecretScanner(rules), redact),
                       with_id(docs, id_col, f"spans {SPANS}" + (", redacted string" if redact is not None else "")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all ``documents``: counts of the usual kinds, a digest of their places, and all places as text."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def only(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    base = [rule.kind for rule in RULES[:3]]
    return found.select(
        F.col("id").alias("doc_id"),
        *(F.size(only(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(joined(only(*base)).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
