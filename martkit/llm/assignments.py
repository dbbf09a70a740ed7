"""A lexer that extracts assignments of literals to names from source code and configuration files.

It matches syntax common to many languages rather than a single grammar, so it also works on
snippets embedded in prose: `name = value`, `name: value`, `name := value`, `"name" => value`, typed
declarations, XML elements, command-line options, setter calls, lookup defaults, passwords in URLs,
YAML block scalars, and entries with a `name` or `key` followed by a `value`. A value may be parenthesized, span
multiple lines, or consist of adjacent literals, and a list of names may be assigned a list of values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_NAME_PATTERN = r"[A-Za-z_$][\w.$-]*+"
_ASSIGNMENT_HINT_RE = re.compile(r"[=:<(]|--|ENV ")
_ASSIGNMENT_HEAD_RE = re.compile(
    rf"""
      <(?P<element>{_NAME_PATTERN})>(?=[^<>\n]*+</)
    | ://[^\s:/@]*+:(?P<url_password>[^\s/@]++)@
    | (?<![\w-])(?:--|ENV[ ]++)(?P<option>{_NAME_PATTERN})[ ]++(?![-=])
    | \b(?:define|fetch|(?:get|put|set)(?:env|Property|default)?)\([ ]*+["'](?P<key>{_NAME_PATTERN})["'],[ ]*+
    | (?<![\w.$])(?i:name|key)["']?[ ]*+[:=][ ]*+["']?(?P<entry>{_NAME_PATTERN})["']?,?\s*+["']?(?i:value)["']?[ ]*+[:=][ ]*+
    | \b(?:set|with)_?(?P<setter>[A-Za-z]\w*+)\([ ]*+
    | (?<![\w.$])(?P<targets>{_NAME_PATTERN}(?:[ ]*+,[ ]*+{_NAME_PATTERN}){{1,15}}+)[)\]]?[ \t]*+:?=(?![=>])[ \t]*+
    | (?<![\w.$])(?P<name>{_NAME_PATTERN})["']?\]?[ \t]*+
      (?: (?::[ ]?[&\w.\[\]]++[ ]++)?=(?![=>]) | := | => | :(?![/:]) )[ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_STRING_LITERAL_RE = re.compile(
    r"""[rbfu@]{0,2}(?:
        \"\"\"((?:[^"]++|"(?!""))*+)\"\"\" | '''((?:[^']++|'(?!''))*+)'''
      | "((?:[^"\\\n]++|\\.)*+)" | '((?:[^'\\\n]++|\\.)*+)' | `([^`\n]*+)`
    )""",
    re.VERBOSE,
)
# The indented lines after `name: |`. A line containing its own assignment ends the block and is lexed separately.
_BLOCK_LINE_PATTERN = r"[^\r\n:=]++=*+(?![^\r\n])"
_BLOCK_SCALAR_RE = re.compile(
    rf"(?<=: )[|>][+-]?\r?\n([ ]++)(?P<lines>{_BLOCK_LINE_PATTERN}(?:\r?\n\1{_BLOCK_LINE_PATTERN})*+)"
)
_UNQUOTED_VALUE_RE = re.compile(r"""(?:\$\{\w++\}|[^\s"'`,;&<>(){}\[\]])++""")
_ELEMENT_TEXT_RE = re.compile(r"[^<>\n]++")
_VARIABLE_RE = re.compile(r"\$?\{([A-Za-z_]\w*+)\}|\$([A-Za-z_]\w*+)", re.ASCII)
_CONCAT_OPERATOR_RE = re.compile(r"""(?:\+|\|\||[.]{1,2}(?=[ $"']))\s*+""")
# Whitespace allowed between operands: on a single or continued line, and inside brackets.
_WHITESPACE_RE = re.compile(r"(?:[ \t]|\\\r?\n)*+")
_BRACKETED_WHITESPACE_RE = re.compile(
    r"(?:\s|\\\r?\n|(?:#|//) [^\n]{0,200}+\n){0,400}+"
)
_STATEMENT_START_RE = re.compile(
    r"(?:\A|[\n;])[ \t]*+(?:(?:const|let|local|my|var) )?[(\[]?\Z"
)
_AUTH_SCHEME_RE = re.compile(r"(?:Bearer|Basic|Token) +")


class Term(NamedTuple):
    """One operand of an assigned expression: a literal or a `variable` reference at `start:end`."""

    start: int
    end: int
    quoted: bool = False
    variable: str | None = None


class Assignment(NamedTuple):
    """An assignment of the concatenated `terms` to `name`."""

    name: str
    terms: list[Term]


def lex_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in `text` in order. Runs in linear time.

    An unquoted word is a variable if an earlier assignment defined it, and a literal otherwise.
    """
    if not _ASSIGNMENT_HINT_RE.search(text):
        return
    defined_names: set[str] = set()
    parser = _ValueParser(text, defined_names)
    for head in _ASSIGNMENT_HEAD_RE.finditer(text):
        kind = head.lastgroup
        if kind == "url_password":
            yield Assignment(
                "url_password",
                list(
                    _split_interpolated_literal(
                        text, *head.span(kind), True, defined_names
                    )
                ),
            )
            continue
        names = [name.strip() for name in head[kind].split(",")]
        if kind == "element":
            content = _ELEMENT_TEXT_RE.match(text, head.end())
            values = [
                (
                    list(
                        _split_interpolated_literal(
                            text, *content.span(), True, defined_names
                        )
                    )
                    if content
                    else []
                )
            ]
        elif block := _BLOCK_SCALAR_RE.match(text, head.end()):
            values = [
                list(
                    _split_interpolated_literal(
                        text, *block.span("lines"), True, defined_names
                    )
                )
            ]
        elif head.end() >= parser.bare_until:
            values = parser.read(head, len(names))
        else:
            continue
        assignments = list(map(Assignment, names[-len(values) :], values))
        yield from assignments
        defined_names.update(normalize_variable_name(name) for name, _ in assignments)


def normalize_variable_name(name: str) -> str:
    """Strip any sigil or qualifier so that `$key`, `self.key` and `key` resolve to the same variable."""
    return name.rpartition(".")[2].lstrip("$")


class _ValueParser:
    """Parser for assignment right-hand sides in one text. `bare_until` is the end of the last unquoted operand."""

    def __init__(self, text: str, defined_names: set[str]) -> None:
        self._text, self._defined = text, defined_names
        self._position = self._depth = self._joined_until = self.bare_until = 0

    def read(self, head: re.Match, num_names: int) -> list[list[Term]]:
        """Parse the value of the last name in `head`, or of its trailing names in a multiple assignment.

        `f(a, b="x", c)` also looks like a multiple assignment, so one is accepted only if it is a standalone
        statement or every value contains a quoted term.
        """
        text, self._position, self._depth = self._text, head.end(), 0
        # A head inside an already parsed value consumes only one operand, to avoid reparsing long concatenations.
        allow_concat = self._position >= self._joined_until
        if num_names > 1 and text.startswith("[", self._position):
            self._enter()
        values = [self._expression(allow_concat)]
        saved_offsets = (self.bare_until, self._joined_until)
        while (
            allow_concat
            and len(values) < num_names
            and text.startswith(",", self._position)
        ):
            self._skip(1)
            values.append(self._expression(allow_concat))
        is_statement = len(values) == num_names > 1 and _STATEMENT_START_RE.search(
            text, head.start() - 80, head.start()
        )
        is_keyword_arg = text.startswith("=", self._position) or any(
            "=" in text[term.start : term.end]
            for value in values[1:]
            for term in value
            if not term.quoted
        )
        if not is_keyword_arg and (
            is_statement or all(any(term.quoted for term in value) for value in values)
        ):
            return values
        self.bare_until, self._joined_until = saved_offsets
        return values[:1]

    def _expression(self, allow_concat: bool) -> list[Term]:
        """Parse concatenated operands starting at the current position."""
        terms: list[Term] = []
        while (operand := self._operand()) is not None:
            terms += operand
            is_quoted = self._position != self.bare_until
            self._skip(0)
            while self._depth and self._text.startswith(")", self._position):
                self._depth -= 1
                self._skip(1)
            concat_op = _CONCAT_OPERATOR_RE.match(self._text, self._position)
            if not (
                allow_concat
                and (
                    concat_op
                    or (
                        is_quoted
                        and _STRING_LITERAL_RE.match(self._text, self._position)
                    )
                )
            ):
                break
            self._skip(len(concat_op[0]) if concat_op else 0)
            self._joined_until = self._position
        return terms

    def _operand(self) -> list[Term] | None:
        """Parse one operand, skipping any opening parentheses. Return None for a call, whose value is unknown."""
        text = self._text
        while text.startswith("(", self._position):
            self._enter()
        if scheme := _AUTH_SCHEME_RE.match(text, self._position):
            self._position = scheme.end()
        if literal := _STRING_LITERAL_RE.match(text, self._position):
            (start, end), self._position = (
                literal.span(literal.lastindex),
                literal.end(),
            )
            scheme = _AUTH_SCHEME_RE.match(text, start, end)
            return list(
                _split_interpolated_literal(
                    text, scheme.end() if scheme else start, end, True, self._defined
                )
            )
        unquoted = _UNQUOTED_VALUE_RE.match(text, self._position)
        # In `options = (name=value)` the parentheses contain a nested assignment.
        if not unquoted or (self._depth and _ASSIGNMENT_HINT_RE.search(unquoted[0])):
            return None
        self._position = self.bare_until = unquoted.end()
        if text.startswith(("(", "["), unquoted.end()):
            return None
        if normalize_variable_name(unquoted[0]) in self._defined:
            return [
                Term(*unquoted.span(), variable=normalize_variable_name(unquoted[0]))
            ]
        return list(
            _split_interpolated_literal(text, *unquoted.span(), False, self._defined)
        )

    def _enter(self) -> None:
        self._depth += 1
        self._skip(1)

    def _skip(self, num_chars: int) -> None:
        self._position = (
            (_BRACKETED_WHITESPACE_RE if self._depth else _WHITESPACE_RE)
            .match(self._text, self._position + num_chars)
            .end()
        )


def _split_interpolated_literal(
    text: str, start: int, end: int, quoted: bool, defined_names: set[str]
) -> Iterator[Term]:
    """Split a literal into terms around its interpolated variables."""
    for match in _VARIABLE_RE.finditer(text, start, end):
        name = match[match.lastindex]
        if (
            name in defined_names
            or match.lastindex == 1
            or (match.start() == start and name.isupper())
        ):
            if start < match.start():
                yield Term(start, match.start(), quoted)
            yield Term(*match.span(), variable=name)
            start = match.end()
    if start < end:
        yield Term(start, end, quoted)
