"""A small template language for chat formats, compiled to Python closures.

A template is text with ``{{ value }}`` and the blocks ``{% for message in messages %}``, ``{% if test %}``
with ``elif`` and ``else``, and ``{% generation %}``, each closed by its ``end``; the text inside a generation
block is what a model learns to write. Values are texts in quotes, fields of the loop's message, and
filters of them: ``{{ message.text | trim | escape }}``. Tests compare values with ``==`` and ``!=`` and
join with ``not``, ``and``, ``or`` and parentheses.

There is nothing else: no calls, no attributes, no assignment, no access to Python. A template can
read the message it formats, so it is safe to take one from anybody, and every message can be
formatted by itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

Message = Mapping[str, str]
#: Receives a piece of output and whether it is in a generation block.
Emit = Callable[[str, bool], None]
Node = tuple

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:(?P<text>"[^"]*"|'[^']*')|(?P<word>[A-Za-z_]\w*(?:\.\w+)?)|(?P<sign>==|!=|[|()]))""")
_WORDS = {"and", "or", "not"}


class TemplateError(ValueError):
    """The template does not follow the language."""


class Controls:
    """Strings with a meaning in the output, and how texts that hold them are written.

    A backslash goes before each control string and each backslash of a text.
    """

    def __init__(self, *strings: str) -> None:
        one = "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
        self._special = re.compile(rf"\\|{one}")
        self._escaped = re.compile(rf"\\(\\|{one})")
        self._marks = re.compile(rf"\\(?:\\|{one})|({one})")

    def escape(self, text: str) -> str:
        return self._special.sub(r"\\\g<0>", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def split(self, text: str) -> list[tuple[str, str]]:
        """The control strings of an output, each with what was written after it, unescaped."""
        marks = [mark for mark in self._marks.finditer(text) if mark[1]]
        ends = [mark.start() for mark in marks] + [len(text)]
        return [(mark[1], self.unescape(text[mark.end() : end])) for mark, end in zip(marks, ends[1:], strict=True)]


class _Expression:
    """Recursive descent over the tokens of one value or test."""

    def __init__(self, source: str, loop: str | None, filters: Mapping[str, Callable[[str], str]]) -> None:
        self.tokens, self.loop, self.filters, self.source = [], loop, filters, source
        at, source = 0, source.rstrip()
        while at < len(source):
            token = _TOKEN.match(source, at)
            if not token:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((token.lastgroup, token[token.lastgroup]))
            at = token.end()
        self.tokens.append(("end", ""))

    def take(self, *wanted: str) -> str | None:
        kind, word = self.tokens[0]
        if kind != "text" and word in wanted:
            self.tokens.pop(0)
            return word
        return None

    def whole(self) -> Node:
        node = self.either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self) -> Node:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.filtered()
        sign = self.take("==", "!=")
        return (sign, node, self.filtered()) if sign else node

    def filtered(self) -> Node:
        node = self.value()
        while self.take("|"):
            kind, name = self.tokens.pop(0)
            if kind != "word" or name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            node = ("filter", self.filters[name], node)
        return node

    def value(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError(f"missing ) in {self.source!r}")
            return node
        kind, word = self.tokens.pop(0)
        if kind == "text":
            return ("text", word[1:-1])
        name, _, part = word.partition(".")
        if kind != "word" or word in _WORDS or not part or name != self.loop:
            raise TemplateError(f"{word!r} is neither a text nor a field of the loop's message")
        return ("field", part)


def fold(node: Node) -> Node:
    """The same tree with every part that no message can change worked out."""
    kind, *parts = node
    if kind in ("text", "field"):
        return node
    if kind == "filter":
        inner = fold(parts[1])
        return ("text", parts[0](inner[1])) if inner[0] == "text" else (kind, parts[0], inner)
    parts = [fold(part) for part in parts]
    if kind in ("and", "or") and parts[0][0] == "text":
        return parts[1] if bool(parts[0][1]) == (kind == "and") else parts[0]
    folded = (kind, *parts)
    if all(part[0] == "text" for part in parts):
        return ("text", value_of(folded)({}))
    return folded


def value_of(node: Node) -> Callable[[Message], str]:
    """A closure that works a value out; a true test gives a text, a false one the empty text."""
    kind, *parts = node
    if kind == "text":
        return lambda message, text=parts[0]: text
    if kind == "field":
        return lambda message, name=parts[0]: message.get(name) or ""
    if kind == "filter":
        apply, inner = parts[0], value_of(parts[1])
        return lambda message: apply(inner(message))
    one = value_of(parts[0])
    if kind == "not":
        return lambda message: "" if one(message) else "true"
    two = value_of(parts[1])
    return {
        "==": lambda message: "true" if one(message) == two(message) else "",
        "!=": lambda message: "true" if one(message) != two(message) else "",
        "and": lambda message: one(message) and two(message),
        "or": lambda message: one(message) or two(message),
    }[kind]


def body_of(nodes: list[Node], learned: bool = False) -> Callable[[Message, Emit], None]:
    """A closure that writes a list of nodes for one message."""
    steps = []
    for kind, *parts in nodes:
        if kind == "write":
            steps.append(lambda message, emit, value=value_of(parts[0]): emit(value(message), learned))
        elif kind == "generation":
            steps.append(body_of(parts[0], True))
        else:
            tests = [(value_of(test), body_of(body, learned)) for test, body in parts[0]]

            def branch(message: Message, emit: Emit, tests=tests) -> None:
                for test, body in tests:
                    if test(message):
                        return body(message, emit)

            steps.append(branch)

    def run(message: Message, emit: Emit) -> None:
        for step in steps:
            step(message, emit)

    return run


@dataclass
class Template:
    """What goes before and after a conversation, and the closure that writes each message."""

    before: str
    message: Callable[[Message, Emit], None]
    after: str

    def format(self, message: Message) -> tuple[str, list[tuple[int, int]]]:
        """One message as text, and the (start, end) of what a model learns of it."""
        pieces, spans, at = [], [], 0

        def emit(piece: str, learned: bool) -> None:
            nonlocal at
            if learned and piece:
                if spans and spans[-1][1] == at:
                    spans[-1] = (spans[-1][0], at + len(piece))
                else:
                    spans.append((at, at + len(piece)))
            pieces.append(piece)
            at += len(piece)

        self.message(message, emit)
        return "".join(pieces), spans


@dataclass
class _Parser:
    filters: Mapping[str, Callable[[str], str]]
    loop: str | None = None
    tags: list[tuple[str, str]] = field(default_factory=list)

    def read(self, source: str) -> list[Node]:
        at = 0
        for tag in _TAG.finditer(source):
            self.tags.append(("raw", source[at : tag.start()]))
            self.tags.append(("value", tag[1]) if tag[1] is not None else ("block", " ".join(tag[2].split())))
            at = tag.end()
        self.tags.append(("raw", source[at:]))
        nodes, _ = self.body(())
        return nodes

    def body(self, ends: tuple[str, ...], learned: bool = False) -> tuple[list[Node], str]:
        """Nodes up to a block that starts with one of ``ends``, and that block."""
        nodes: list[Node] = []

        def write(node: Node) -> None:
            if node[0] == "text" and nodes and nodes[-1][0] == "write" and nodes[-1][1][0] == "text":
                node = ("text", nodes.pop()[1][1] + node[1])
            if node != ("text", ""):
                nodes.append(("write", node))

        while self.tags:
            kind, text = self.tags.pop(0)
            if kind == "raw":
                write(("text", text))
            elif kind == "value":
                write(self.expression(text))
            elif text.split(" ")[0] in ends:
                return nodes, text
            elif text == "generation" and not learned:
                nodes.append(("generation", self.body(("endgeneration",), True)[0]))
            elif text.startswith("if "):
                nodes.extend(self.branches(text, learned))
            elif (loop := re.fullmatch(r"for (\w+) in messages", text)) and self.loop is None:
                self.loop = loop[1]
                nodes.append(("for", self.body(("endfor",))[0]))
                self.loop = None
            else:
                raise TemplateError(f"block {text!r} cannot stand here")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    def expression(self, text: str) -> Node:
        return fold(_Expression(text, self.loop, self.filters).whole())

    def branches(self, block: str, learned: bool) -> list[Node]:
        tests: list[tuple[Node, list[Node]]] = []
        while not block.startswith("endif"):
            word, _, test = block.partition(" ")
            condition = ("text", "true") if word == "else" else self.expression(test)
            body, block = self.body(("endif",) if word == "else" else ("elif", "else", "endif"), learned)
            if condition != ("text", ""):
                tests.append((condition, body))
            if condition[0] == "text" and condition[1] and len(tests) == 1 and word != "else":
                while not block.startswith("endif"):  # the others can never be reached
                    _, block = self.body(("elif", "else", "endif"), learned)
                return body
        return [("if", tests)] if tests else []


def compile_template(source: str, controls: Controls | None = None) -> Template:
    """Compile a template with one loop over the messages; texts around it stand once.

    The filters are ``escape`` (see Controls), ``trim``, ``lower`` and ``upper``.
    """
    controls = controls or Controls()
    filters = {"escape": controls.escape, "trim": str.strip, "lower": str.lower, "upper": str.upper}
    nodes = _Parser(filters).read(source)
    loops = [i for i, node in enumerate(nodes) if node[0] == "for"]
    around = [node for node in nodes if node[0] != "for"]
    if len(loops) != 1 or any(node[0] != "write" or node[1][0] != "text" for node in around):
        raise TemplateError("a template has one loop over messages, with plain text around it")
    before, after = ("".join(node[1][1] for node in part) for part in (nodes[: loops[0]], nodes[loops[0] + 1 :]))
    return Template(before, body_of(nodes[loops[0]][1]), after)
