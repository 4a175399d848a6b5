"""Credential detection and redaction.

Three regex rules produce the base findings. In addition, assignments are tokenized into names and
literals, constants are propagated between variables, and each literal is scored by the most
sensitive variable it flows into. This detects ``a = "x7!pQ"`` and ``b = "r2#Lm"`` when they are
used in ``db_pass = a + b``.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.assignments import Term, parse_assignments
from tillflow.llm.columns import annotate, temp_column_name

# Maps each kind to (pattern, minimum secret length). The last capture group is the secret.
BASE_RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
KINDS = (*BASE_RULES, "literal", "propagated")

# Confidence that a word (or two adjacent words joined) in an identifier indicates a credential.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        ["password", "passwd", "passphrase", "pwd", "secret", "apikey"], 1.0
    ),
    **dict.fromkeys(
        ["accesskey", "privatekey", "signingkey", "encryptionkey", "secretkey"], 1.0
    ),
    **dict.fromkeys(
        ["token", "credential", "credentials", "pass", "authorization"], 0.9
    ),
    **dict.fromkeys(["auth", "bearer", "salt"], 0.7),
    "key": 0.5,
}
# Identifiers ending in one of these words hold metadata about a credential, not the credential.
DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint id label length message name "
    "path policy prompt size ttl type uri url".split()
)

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_REFERENCE = re.compile(r"\$?\{(\w+)\}|\$(\w+)")
_PLACEHOLDER = re.compile(
    r"(.)\1*|<.*>|\[[A-Z_]+\]|\{\{.*\}\}|\$?\{\w+\}|\$[A-Z_]+|%\w+%"
    r"|(?i:change_?me|your[_ -].*|example|redacted|password|passwd|#[0-9a-f]{6})"
)
_CODE_NAME = re.compile(r"[A-Za-z_.-]+[:!]?")
_CHARACTER_CLASSES = tuple(map(re.compile, ["[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"]))

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "name": pa.string(),
        "score": pa.float64(),
    }
)


class Finding(NamedTuple):
    """A detected secret's span and the identifier that triggered the finding, if any.

    Offsets are in code points and ``end`` is exclusive. The secret itself begins at
    ``value_start``, since an ``assign`` match also includes the leading keyword.
    """

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None = None
    score: float = 1.0


class _Value(NamedTuple):
    """An assigned value: its literals, source value indices, total length and character classes."""

    name: str
    literals: list[Term]
    sources: list[int]
    length: int
    classes: set[int]


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column of findings in each row's full ``text``, sorted by start and kind.

    Base findings are always included, and findings of different kinds may overlap. Literals
    scoring at least ``min_score`` are also reported: as ``literal`` if assigned directly to a
    sensitive variable, or as ``propagated`` if they reach it through other variables.

    Null and empty texts have no findings, duplicate rows get identical findings, and empty input
    produces empty output. An existing ``secrets`` column is overwritten; all others are preserved.
    No shuffle is required.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        return [[find_secrets(text, min_score) for text in texts.to_pylist()]]

    return annotate(docs, scan_batch, pa.schema({"secrets": pa.list_(_FINDING_TYPE)}))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = 0.5
) -> DataFrame:
    """Replace the values detected by ``scan_secrets`` with ``mask``, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts without findings are unchanged.
    """

    def redact(text: str) -> str | None:
        parts, position = [], 0
        for start, end in sorted(
            (f.value_start, f.end) for f in find_secrets(text, min_score)
        ):
            if start >= position:
                parts += [text[position:start], mask]
            position = max(position, end)
        return "".join([*parts, text[position:]]) if parts else None

    redacted_col = temp_column_name()
    schema = pa.schema({redacted_col: pa.string()})
    docs = annotate(docs, lambda texts: [list(map(redact, texts.to_pylist()))], schema)
    return docs.withColumn("text", F.coalesce(redacted_col, "text")).drop(redacted_col)


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    """Find the secrets in a single text. See ``scan_secrets`` for details."""
    findings = [
        Finding(kind, *match.span(), match.start(pattern.groups))
        for kind, (pattern, min_length) in BASE_RULES.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    findings += _find_sensitive_literals(_propagate_constants(text), min_score)
    return sorted(findings, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def name_sensitivity(name: str) -> float:
    """Return the confidence, from 0 to 1, that a variable or key with this name holds a credential.

    The last word identifies what the value is, so ``access_token`` outscores ``token_pattern``.
    """
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS:
        return 0.0
    *prefix_scores, last_score = (
        max(SENSITIVE_WORDS.get(word, 0.0), SENSITIVE_WORDS.get(prev_word + word, 0.0))
        for prev_word, word in pairwise(["", *words])
    )
    return max(last_score, 0.6 * max(prefix_scores, default=0.0))


def _propagate_constants(text: str) -> list[_Value]:
    """Return the value of each assignment, resolving references to their latest definition."""
    values, latest_defs = [], {}
    for _, name, terms, is_append in parse_assignments(text):
        literals, parts, refs = [], [], [name] if is_append else []
        for term in terms:
            content = text[term.start : term.end]
            interpolated_refs = [
                braced or plain for braced, plain in _REFERENCE.findall(content)
            ]
            refs += interpolated_refs
            if any(ref in latest_defs for ref in interpolated_refs):
                content = _REFERENCE.sub("", content)
            if not term.is_quoted and (
                content in latest_defs or _CODE_NAME.fullmatch(content)
            ):
                refs.append(content)
            elif content and not _PLACEHOLDER.fullmatch(content):
                literals.append(term)
                parts.append(content)
        literal_text, sources = "".join(parts), [
            latest_defs[ref] for ref in refs if ref in latest_defs
        ]
        length = min(
            len(literal_text) + sum(values[source].length for source in sources),
            len(text),
        )
        char_classes = {
            i
            for i, pattern in enumerate(_CHARACTER_CLASSES)
            if pattern.search(literal_text)
        }
        char_classes = char_classes.union(
            *(values[source].classes for source in sources)
        )
        latest_defs[name] = len(values)
        values.append(_Value(name, literals, sources, length, char_classes))
    return values


def _score(value: _Value) -> float:
    """Return the name's sensitivity, discounted for short values or few character classes."""
    if value.length < 6:
        return 0.0
    complexity = (
        0.4 + 0.3 * min(value.length, 20) / 20 + 0.1 * min(len(value.classes), 3)
    )
    return round(name_sensitivity(value.name) * complexity, 4)


def _find_sensitive_literals(
    values: list[_Value], min_score: float
) -> Iterator[Finding]:
    """Trace sensitive values back to their literals, reporting each once with its highest score."""
    scores, visited = list(map(_score, values)), set()
    for target in sorted(range(len(values)), key=lambda i: -scores[i]):
        stack = [target] if scores[target] >= min_score else []
        while stack:
            if (index := stack.pop()) not in visited:
                visited.add(index)
                stack += values[index].sources
                kind = "literal" if index == target else "propagated"
                for start, end, _ in values[index].literals:
                    yield Finding(
                        kind, start, end, start, values[target].name, scores[target]
                    )
