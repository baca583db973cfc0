"""A small template language for chat formats, compiled to Python closures.

    {{ expression }}                                   write a value
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% for turn in turns %} ... {% endfor %}           once, at the top level
    {% generation %} ... {% endgeneration %}           text that a model should learn to write

Expressions know strings in single quotes, ``turn.role`` and ``turn.text``
(inside the loop), the template's settings, ``+``, ``==``, ``!=``, ``not``,
``and``, ``or``, brackets and filters, as in ``turn.text | escape``.  There is nothing else to reach:
no attributes, calls or imports, and an unknown name fails when the template
is compiled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

TAG = re.compile(r"\{\{\s*(.*?)\s*\}\}|\{%\s*(.*?)\s*%\}", re.S)
SYMBOL = re.compile(r"\s*('(?:[^'\\]|\\.)*'|==|!=|[|+()]|[A-Za-z_][\w.]*|\S)")


def escape(text: str) -> str:
    """Break up ``<|``, with which all control strings begin; ``unescape`` undoes it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


def one_line(text: str) -> str:
    """Escaped, and without line breaks; ``many_lines`` undoes it."""
    return escape(text).replace("%", "%25").replace("\n", "%0A")


def many_lines(text: str) -> str:
    return unescape(text.replace("%0A", "\n").replace("%25", "%"))


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "line": one_line, "trim": str.strip, "lower": str.lower, "upper": str.upper}
OPERATIONS: dict[str, Callable] = {
    "+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a, **FILTERS}


class Value(NamedTuple):
    """A constant."""
    value: str | bool


class Field(NamedTuple):
    """A field of the current turn."""
    name: str


class Apply(NamedTuple):
    """An operation or filter on expressions."""
    name: str
    args: tuple


class Choice(NamedTuple):
    condition: tuple
    then: tuple
    otherwise: tuple


class Marked(NamedTuple):
    """Text to be learned."""
    body: tuple


class Sequence(NamedTuple):
    parts: tuple


class TemplateError(ValueError):
    """A template that can't be compiled."""


class Written:
    """The text that a template writes, and the spans to be learned."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


class _Expression:
    """Reads one expression; the loosest operators come first."""

    LEVELS = (("or",), ("and",), ("==", "!="), ("+",))

    def __init__(self, source: str, settings: dict[str, str | bool], in_loop: bool):
        self.source, self.symbols, self.settings, self.in_loop = source, SYMBOL.findall(source), settings, in_loop

    def next(self, *wanted: str) -> str | None:
        if self.symbols and (not wanted or self.symbols[0] in wanted):
            return self.symbols.pop(0)
        return None

    def whole(self) -> tuple:
        tree = self.level(0)
        if self.symbols:
            raise TemplateError(f"unexpected {self.symbols[0]!r} in {self.source!r}")
        return tree

    def level(self, depth: int) -> tuple:
        if depth == len(self.LEVELS):
            return self.filtered()
        if self.LEVELS[depth] == ("==", "!=") and self.next("not"):
            return Apply("not", (self.level(depth),))
        left = self.level(depth + 1)
        while name := self.next(*self.LEVELS[depth]):
            left = Apply(name, (left, self.level(depth + 1)))
        return left

    def filtered(self) -> tuple:
        tree = self.single()
        while self.next("|"):
            name = self.next()
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            tree = Apply(name, (tree,))
        return tree

    def single(self) -> tuple:
        symbol = self.next()
        if symbol == "(":
            tree = self.level(0)
            if not self.next(")"):
                raise TemplateError(f"missing ) in {self.source!r}")
            return tree
        if symbol and len(symbol) > 1 and symbol[0] == "'":
            return Value(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], symbol[1:-1], flags=re.S))
        if symbol in ("turn.role", "turn.text") and self.in_loop:
            return Field(symbol[5:])
        if symbol in self.settings:
            return Value(self.settings[symbol])
        raise TemplateError(f"unknown name {symbol!r} in {self.source!r}")


def fold(node: tuple) -> tuple:
    """Work out all that doesn't depend on a turn, and join neighbouring constants."""
    if isinstance(node, Apply):
        args = tuple(map(fold, node.args))
        if all(isinstance(a, Value) for a in args):
            return Value(OPERATIONS[node.name](*[a.value for a in args]))
        return Apply(node.name, args)
    if isinstance(node, Choice):
        condition = fold(node.condition)
        if isinstance(condition, Value):
            return fold(node.then if condition.value else node.otherwise)
        return Choice(condition, fold(node.then), fold(node.otherwise))
    if isinstance(node, Marked):
        return Marked(fold(node.body))
    if isinstance(node, Sequence):
        parts: list[tuple] = []
        for part in map(fold, node.parts):
            for p in part.parts if isinstance(part, Sequence) else (part,):
                if isinstance(p, Value) and parts and isinstance(parts[-1], Value):
                    parts[-1] = Value(str(parts[-1].value) + str(p.value))
                elif p != Value(""):
                    parts.append(p)
        return parts[0] if len(parts) == 1 else Sequence(tuple(parts))
    return node


def evaluator(node: tuple) -> Callable[[tuple[str, str]], str | bool]:
    """A closure that gives an expression's value for a turn ``(role, text)``."""
    if isinstance(node, Value):
        return lambda turn: node.value
    if isinstance(node, Field):
        at = ("role", "text").index(node.name)
        return lambda turn: turn[at]
    call, args = OPERATIONS[node.name], [evaluator(a) for a in node.args]
    if len(args) == 1:
        return lambda turn: call(args[0](turn))
    return lambda turn: call(args[0](turn), args[1](turn))


def writer(node: tuple) -> Callable[[tuple[str, str], Written], None]:
    """A closure that writes a part of the template for a turn."""
    if isinstance(node, Sequence):
        parts = [writer(p) for p in node.parts]

        def sequence(turn: tuple[str, str], out: Written) -> None:
            for part in parts:
                part(turn, out)
        return sequence
    if isinstance(node, Choice):
        condition, then, otherwise = evaluator(node.condition), writer(node.then), writer(node.otherwise)
        return lambda turn, out: (then if condition(turn) else otherwise)(turn, out)
    if isinstance(node, Marked):
        body = writer(node.body)

        def marked(turn: tuple[str, str], out: Written) -> None:
            start = out.size
            body(turn, out)
            out.spans.append((start, out.size))
        return marked
    value = evaluator(node)
    return lambda turn, out: out.write(str(value(turn)))


class Template:
    """A compiled template: what opens a conversation, what each turn adds, and what closes it."""

    def __init__(self, source: str, settings: dict[str, str | bool] | None = None):
        self.settings, self.in_loop = settings or {}, False
        self.loop: tuple | None = None
        pieces, at = [], 0
        for tag in TAG.finditer(source):
            pieces += [("", source[at:tag.start()]), ("value", tag[1]) if tag[2] is None else ("tag", tag[2])]
            at = tag.end()
        self.pieces = [*pieces, ("", source[at:])]
        before, end = self._block(top=True)
        after = Sequence(()) if end is None else self._block()[0]
        if self.pieces:
            raise TemplateError("unexpected end of a block")
        self.trees = [fold(t) for t in (before, self.loop or Sequence(()), after)]
        self.opening, self.turn, self.closing = map(writer, self.trees)

    @property
    def frames(self) -> bool:
        """Whether anything is written before or after the turns."""
        return any(t != Sequence(()) for t in (self.trees[0], self.trees[2]))

    def _expression(self, source: str) -> tuple:
        return _Expression(source, self.settings, self.in_loop).whole()

    def _block(self, *ends: str, top: bool = False) -> tuple[tuple, str | None]:
        """The parts up to one of the tags ``ends``, and that tag; at the top level also up to the end of the loop."""
        parts: list[tuple] = []
        while self.pieces:
            kind, content = self.pieces.pop(0)
            word = content.split(" ", 1)[0]
            if kind != "tag":
                parts.append(self._expression(content) if kind else Value(content))
            elif word in ends:
                return Sequence(tuple(parts)), content
            elif word == "if":
                parts.append(self._choice(content[2:]))
            elif word == "generation":
                parts.append(Marked(self._block("endgeneration")[0]))
            elif top and " ".join(content.split()) == "for turn in turns":
                self.in_loop = True
                self.loop = self._block("endfor")[0]
                self.in_loop = False
                return Sequence(tuple(parts)), "endfor"
            else:
                raise TemplateError(f"unexpected tag {content!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return Sequence(tuple(parts)), None

    def _choice(self, condition: str) -> tuple:
        test = self._expression(condition)
        then, end = self._block("elif", "else", "endif")
        otherwise: tuple = Sequence(())
        if end.startswith("elif"):
            otherwise = self._choice(end[4:])
        elif end == "else":
            otherwise = self._block("endif")[0]
        return Choice(test, then, otherwise)
