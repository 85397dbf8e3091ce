"""A small template language for chat transcripts, compiled to Python closures.

Syntax: ``{{ expression }}`` writes a value, ``{% for name in name %}``,
``{% if expression %} {% else %}`` and ``{% generation %}`` hold a body up to
``{% endfor %}``, ``{% endif %}`` or ``{% endgeneration %}``.  Expressions are
string literals, names, fields (``message.role``), ``==``, ``!=``, ``and``,
``or``, ``not``, ``~`` to join strings, parentheses, and the filters
``| escape``, ``| trim`` and ``| upper``.  There are no calls, no indexing and
no attributes: a field is a key of a dictionary, so a template reaches only
the data that it is given.

``compile_template`` parses the source into a tree, folds what is constant and
returns a function that yields ``(text, generated)`` pieces; ``generated`` is
true inside ``{% generation %}``.  Loops take any iterable, so a conversation
is rendered while it is read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*)"
                   r"|(==|!=|[|~()]))")
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
WORDS = {"and", "or", "not"}

Piece = tuple[str, bool]
Filters = dict[str, Callable[[str], str]]


class TemplateError(ValueError):
    """The template is not in the language."""


@dataclass(frozen=True)
class Literal:
    value: object


@dataclass(frozen=True)
class Name:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    """An operator or filter with its operands."""
    op: str
    args: tuple


@dataclass
class Output:
    value: object


@dataclass
class Block:
    """A ``for``, ``if`` or ``generation`` tag; ``head`` is what follows the word."""
    kind: str
    head: object = None
    body: list = field(default_factory=list)
    other: list = field(default_factory=list)


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str, filters: Filters):
        self.source, self.filters, self.tokens, at = source, filters, [], 0
        while at < len(source.rstrip()):
            m = TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:].strip()!r}")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()

    def parse(self):
        value = self._either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return value

    def _take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != 1 and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def _either(self):
        left = self._both()
        while self._take("or"):
            left = Apply("or", (left, self._both()))
        return left

    def _both(self):
        left = self._negated()
        while self._take("and"):
            left = Apply("and", (left, self._negated()))
        return left

    def _negated(self):
        return Apply("not", (self._negated(),)) if self._take("not") else self._compared()

    def _compared(self):
        left = self._joined()
        while op := self._take("==", "!="):
            left = Apply(op, (left, self._joined()))
        return left

    def _joined(self):
        left = self._filtered()
        while self._take("~"):
            left = Apply("~", (left, self._filtered()))
        return left

    def _filtered(self):
        value = self._atom()
        while self._take("|"):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            value = Apply(f"|{name}", (value,))
        return value

    def _atom(self):
        if self._take("("):
            value = self._either()
            if not self._take(")"):
                raise TemplateError(f"missing ) in {self.source!r}")
            return value
        if not self.tokens or self.tokens[0][0] == 3 or self.tokens[0][1] in WORDS:
            raise TemplateError(f"a value is missing in {self.source!r}")
        kind, word = self.tokens.pop(0)
        if kind == 1:
            return Literal(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), word[1:-1], flags=re.S))
        return Name(tuple(word.split(".")))


def parse(source: str, filters: Filters) -> list:
    """The syntax tree: literals, outputs and blocks in order."""
    top = Block("top")
    open_blocks, into = [top], top.body
    for part in TAG.split(source):
        if part.startswith("{{") and part.endswith("}}"):
            into.append(Output(_Expression(part[2:-2], filters).parse()))
        elif part.startswith("{%") and part.endswith("%}"):
            word, _, rest = part[2:-2].strip().partition(" ")
            block = open_blocks[-1]
            if word == "for":
                m = re.fullmatch(r"\s*(\w+)\s+in\s+([\w.]+)\s*", rest)
                if not m:
                    raise TemplateError(f"cannot read {part!r}")
                head = (m[1], Name(tuple(m[2].split("."))))
            elif word == "if":
                head = _Expression(rest, filters).parse()
            elif word == "generation":
                head = None
            elif word == "else" and block.kind == "if" and into is block.body:
                into = block.other
                continue
            elif word == f"end{block.kind}":
                open_blocks.pop()
                outer = open_blocks[-1]
                into = outer.other if outer.other and outer.other[-1] is block else outer.body
                continue
            else:
                raise TemplateError(f"unexpected {part!r}")
            block = Block(word, head)
            into.append(block)
            open_blocks.append(block)
            into = block.body
        elif part:
            into.append(Output(Literal(part)))
    if len(open_blocks) > 1:
        raise TemplateError(f"{open_blocks[-1].kind} has no end")
    return top.body


def _apply(op: str, args: list, filters: Filters):
    if op == "==":
        return args[0] == args[1]
    if op == "!=":
        return args[0] != args[1]
    if op == "~":
        return _text(args[0]) + _text(args[1])
    if op == "not":
        return not args[0]
    return filters[op[1:]](_text(args[0]))


def _text(value: object) -> str:
    return "" if value is None else str(value)


def fold_value(node, filters: Filters):
    """The expression with every constant part replaced by its value."""
    if not isinstance(node, Apply):
        return node
    args = [fold_value(a, filters) for a in node.args]
    if node.op in ("and", "or") and isinstance(args[0], Literal):
        return args[1] if bool(args[0].value) == (node.op == "and") else args[0]
    if node.op not in ("and", "or") and all(isinstance(a, Literal) for a in args):
        return Literal(_apply(node.op, [a.value for a in args], filters))
    return Apply(node.op, tuple(args))


def fold(nodes: list, filters: Filters) -> list:
    """The tree without constant tests, with neighbouring literals joined."""
    out: list = []
    for node in nodes:
        if isinstance(node, Output):
            found = [Output(fold_value(node.value, filters))]
        elif node.kind == "if":
            head = fold_value(node.head, filters)
            body, other = fold(node.body, filters), fold(node.other, filters)
            if isinstance(head, Literal):
                found = body if head.value else other
            else:
                found = [Block("if", head, body, other)]
        else:
            found = [Block(node.kind, node.head, fold(node.body, filters))]
        for item in found:
            last = out[-1] if out else None
            if (isinstance(item, Output) and isinstance(item.value, Literal)
                    and isinstance(last, Output) and isinstance(last.value, Literal)):
                out[-1] = Output(Literal(_text(last.value.value) + _text(item.value.value)))
            else:
                out.append(item)
    return out


def _value(node, filters: Filters) -> Callable[[dict], object]:
    if isinstance(node, Literal):
        return lambda names, v=node.value: v
    if isinstance(node, Name):
        def look_up(names: dict, path=node.path):
            found: object = names
            for key in path:
                found = found.get(key) if isinstance(found, dict) else None
            return found
        return look_up
    args = [_value(a, filters) for a in node.args]
    if node.op == "and":
        return lambda names: args[0](names) and args[1](names)
    if node.op == "or":
        return lambda names: args[0](names) or args[1](names)
    return lambda names, op=node.op: _apply(op, [a(names) for a in args], filters)


def _body(nodes: list, filters: Filters, generated: bool) -> Callable[[dict], Iterator[Piece]]:
    steps = [_step(n, filters, generated) for n in nodes]

    def run(names: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(names)
    return run


def _step(node, filters: Filters, generated: bool) -> Callable[[dict], Iterator[Piece]]:
    if isinstance(node, Output):
        value = _value(node.value, filters)

        def write(names: dict) -> Iterator[Piece]:
            yield _text(value(names)), generated
        return write
    if node.kind == "generation":
        return _body(node.body, filters, True)
    body = _body(node.body, filters, generated)
    if node.kind == "if":
        test, other = _value(node.head, filters), _body(node.other, filters, generated)
        return lambda names: body(names) if test(names) else other(names)
    name, items = node.head[0], _value(node.head[1], filters)

    def loop(names: dict) -> Iterator[Piece]:
        for item in items(names) or ():
            yield from body({**names, name: item})
    return loop


def compile_template(source: str, filters: Filters | None = None) -> Callable[[dict], Iterator[Piece]]:
    """A function from names to ``(text, generated)`` pieces."""
    known = {"trim": str.strip, "upper": str.upper, **(filters or {})}
    return _body(fold(parse(source, known), known), known, False)
