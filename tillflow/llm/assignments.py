"""A lexer that extracts source code and configuration assignments from anywhere in a text.

It recognises ``name = value`` and equivalent syntax in common languages, JSON, YAML, INI and shell
files, connection strings, XML elements and C macros, as well as settings written as a ``name``
field followed by a ``value`` field. It also recognises implicit assignments, which have no
operator: setter calls, command-line options, Dockerfile ``ENV`` instructions and URL passwords.

A value is either a YAML block scalar or a chain of literals and identifiers joined by concatenation
operators, fallback operators or implicit concatenation inside parentheses.
"""

import heapq
import re
from collections.abc import Iterator
from typing import NamedTuple

_MAX_TARGET_LENGTH = 160

_SIGN = re.compile(r"[:=>#][=>]*")
_ASSIGNMENT_OPERATORS = ("=", ":", ":=", "=>")
_MACRO = re.compile(r"define[ \t]++(\w++)(?=[ \t])")
# Patterns for the left-hand side of an operator are matched against the reversed text.
_TARGET = re.compile(
    r"""(?P<appends>\+|\.(?=[ \t]))?[ \t]*\]?["']?(?P<name>\w[\w.-]*)"""
)
_TYPED_TARGET = re.compile(r"[ \t]+[\w\[\]&|.]+[ \t]+:(?P<name>\w[\w.-]*)")
_TARGET_LIST = re.compile(r"[ \t]*+(?P<names>\w++(?: ?,\w++)++)[ \t]*+(?:\n|\Z)")
_ELEMENT = re.compile(r"(?P<name>\w[\w.-]*)<")
_ELEMENT_TEXT = re.compile(r"\s*+([^\s<>]++)\s*+</")
_TYPE_BEFORE_SIGN = re.compile(r"[ \t]++[\w\[\]&|.]++[ \t]++=(?!=)")
_TERM = re.compile(
    r"""[ \t]*+(?:
        [bfruBFRU]{0,2}(?P<quote>(?P<triple>"{3}|'{3})|["'`])
        (?P<quoted>(?:\\.|(?!(?P=quote))(?(triple)(?s:.)|.))*+)(?P=quote)
      | (?P<bare>(?:\$\{\w+\}|[^\s"'`=,;&?<>(){}\[\]])++(?:={1,2}(?![^\s,;&"']))?+)(?![=(\[])
      | [^\s"'`=,;&?<>(){}\[\]]*+
    )""",
    re.VERBOSE,
)
_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|(?:\|\||\?\?|(?<= )\.\.?)(?=[ \t]*+["'$]))[ \t]*+(?:\\?\r?\n)?"""
)
_BRACKET = re.compile(r"""[ \t]*+\(\s*+(?=[bfruBFRU]{0,2}["'])""")
_CONCAT_IN_BRACKETS = re.compile(r"""\s*+(?:\+\s*+|(?=[bfruBFRU]{0,2}["']))""")
_YAML_BLOCK_SCALAR = re.compile(
    r" ++[|>][+-]? *+\r?\n(?P<indent> ++)(?P<lines>\S.*+(?:\n(?P=indent).*+)*+)"
)

_URL_PASSWORD = re.compile(r"""://[^\s:/@"']*+:([^\s/@"']++)@""")
# Prefixes of implicitly assigned values. A ``fallback`` match doesn't overwrite the existing value.
_IMPLICIT_ASSIGNMENT_PATTERNS = [
    re.compile(r"(?P<name>--\w[\w-]{0,60}+)(?=[ \t]++[^-=])"),
    re.compile(r"ENV[ \t]++(?P<name>\w++)(?=[ \t]++[^=])"),
    re.compile(r"""(?P<name>(?:set|with)[A-Z_]\w{0,60}+)\((?!["'][\w.-]++["'],)"""),
    re.compile(
        r"""(?:define|put|set|option|config|env|get)(?P<fallback>(?<=env|get))?\w{0,20}+
            \([ ]?["'](?P<name>\w[\w.-]*+)["'],""",
        re.VERBOSE,
    ),
]


class Term(NamedTuple):
    """The span of a literal or identifier, excluding any quotes."""

    start: int
    end: int
    is_quoted: bool


class Assignment(NamedTuple):
    """A target name and the terms, starting at ``position``, that set or append to its value."""

    position: int
    name: str
    terms: list[Term]
    appends: bool = False


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in ``text`` in order, including those inside quoted strings."""
    url_passwords = (
        Assignment(url.start(1), "url.password", [Term(*url.span(1), True)])
        for url in _URL_PASSWORD.finditer(text)
    )
    implicit = (
        _parse_implicit_assignments(text, pattern)
        for pattern in _IMPLICIT_ASSIGNMENT_PATTERNS
    )
    return heapq.merge(_resolve_key_value_pairs(text), url_passwords, *implicit)


def _parse_implicit_assignments(text: str, pattern: re.Pattern) -> Iterator[Assignment]:
    for match in pattern.finditer(text):
        terms, _ = _parse_term_chain(text, match.end(), None)
        is_fallback = match.groupdict().get("fallback") is not None
        yield Assignment(match.end(), match["name"], terms, is_fallback)


def _resolve_key_value_pairs(text: str) -> Iterator[Assignment]:
    """Yield assignments, naming each ``value`` after a directly preceding ``name`` or ``key``."""
    key = None
    for assignment in _lex(text):
        field_name = assignment.name.lower()
        yield (
            assignment._replace(name=key)
            if key and field_name == "value"
            else assignment
        )
        is_key = field_name in ("name", "key") and len(assignment.terms) == 1
        key = (
            text[assignment.terms[0].start : assignment.terms[0].end]
            if is_key
            else None
        )


def _lex(text: str) -> Iterator[Assignment]:
    """Yield explicit assignments.

    Only single terms are parsed inside a YAML block or term chain, to keep the running time linear.
    """
    position = compound_end = 0
    while op := _SIGN.search(text, position):
        position = op.end()
        reversed_lhs = text[max(0, op.start() - _MAX_TARGET_LENGTH) : op.start()][::-1]
        if op[0] == ">":
            if (tag := _ELEMENT.match(reversed_lhs)) and (
                value := _ELEMENT_TEXT.match(text, position)
            ):
                yield Assignment(
                    position, tag["name"][::-1], [Term(*value.span(1), True)]
                )
            continue
        if op[0] == "#" and (macro := _MACRO.match(text, position)):
            name = macro[1]
            appends = False
            position = macro.end()
        elif op[0] in _ASSIGNMENT_OPERATORS and (target := _TARGET.match(reversed_lhs)):
            if op[0] == ":" and _TYPE_BEFORE_SIGN.match(text, position):
                continue
            name_match = (op[0] == "=" and _TYPED_TARGET.match(reversed_lhs)) or target
            name = name_match["name"][::-1]
            appends = bool(target["appends"])
        else:
            continue

        if position < compound_end:
            terms, position = _parse_term_chain(text, position, None)
        elif op[0] in ("=", ":=") and (
            unpacked := _parse_tuple_unpacking(text, position, reversed_lhs)
        ):
            yield from unpacked
            compound_end = unpacked[-1].terms[0].start
            continue
        elif block := _YAML_BLOCK_SCALAR.match(text, position):
            position, compound_end = block.span("lines")
            terms = [Term(position, compound_end, True)]
        elif bracket := _BRACKET.match(text, position):
            terms, position = _parse_term_chain(
                text, bracket.end(), _CONCAT_IN_BRACKETS
            )
        else:
            terms, position = _parse_term_chain(text, position, _OPERATOR)
        if len(terms) > 1:
            compound_end = terms[-1].start
        yield Assignment(op.end(), name, terms, appends)


def _parse_tuple_unpacking(
    text: str, start: int, reversed_lhs: str
) -> list[Assignment]:
    """Parse a line like ``a, b = x, y``. Return an empty list unless every target has a term."""
    targets = _TARGET_LIST.match(reversed_lhs)
    assignments, position = [], start
    for name in targets["names"][::-1].split(",") if targets else []:
        term = _TERM.match(text, position)
        if not term.lastgroup or (assignments and text[position - 1] != ","):
            return []
        assignments.append(Assignment(start, name.strip(), [_term_from_match(term)]))
        position = term.end() + 1
    return assignments


def _term_from_match(match: re.Match) -> Term:
    return Term(*match.span(match.lastgroup), match.lastgroup == "quoted")


def _parse_term_chain(
    text: str, start: int, separator: re.Pattern | None
) -> tuple[list[Term], int]:
    """Parse terms from ``start`` and return them with the position at which to resume scanning.

    Function calls are not treated as terms.
    """
    terms, position = [], start
    while (match := _TERM.match(text, position)).lastgroup:
        terms.append(_term_from_match(match))
        if not (separator_match := separator and separator.match(text, match.end())):
            break
        position = separator_match.end()
    return terms, next((term.start for term in terms if term.is_quoted), match.end())
