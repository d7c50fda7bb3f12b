"""A small template language for conversations, compiled to Python closures.

Templates consist of text and tags::

    {{ expression }}                                  its value as text
    {% for NAME in NAME %} ... {% endfor %}           with loop.first, loop.last and loop.index
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}          text that a model learns to write
    {# comment #}

Expressions are a safe part of Python: texts, whole numbers, names, ``name.field``, ``+``,
comparisons, ``and``, ``or``, ``not``, ``a if b else c``, and calls of the functions given to
:func:`compile_template`. Fields are looked up in dictionaries only, so a template can't reach any
Python object. Unknown names and everything else fail when the template is compiled.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

#: Text and whether a model learns to write it; None after each round of an outermost loop.
Piece = tuple[str, bool] | None
Value = Callable[[dict], object]
Renderer = Callable[[dict, bool], Iterator[Piece]]

_TAG = re.compile(r"""\{\#.*?\#\}|\{\{((?:'[^']*'|"[^"]*"|(?!\}\}).)*)\}\}|\{%((?:'[^']*'|"[^"]*"|(?!%\}).)*)%\}""", re.S)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
            ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


class TemplateError(ValueError):
    """A template that doesn't follow the language."""


@dataclass(frozen=True)
class Text:
    text: str


@dataclass(frozen=True)
class Output:
    value: ast.expr


@dataclass(frozen=True)
class Loop:
    name: str
    over: str
    body: tuple


@dataclass(frozen=True)
class Choice:
    test: ast.expr
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def parse(template: str) -> tuple:
    """The syntax tree of a template: a sequence of nodes."""
    tokens, at = [], 0
    for match in _TAG.finditer(template):
        tokens.append(("text", template[at : match.start()]))
        if match[1] is not None:
            tokens.append(("output", match[1].strip()))
        elif match[2] is not None:
            word, _, rest = match[2].strip().partition(" ")
            tokens.append((word, rest.strip()))
        at = match.end()
    tokens.append(("text", template[at:]))
    nodes, end = _body(iter(tokens), ())
    assert end is None
    return nodes


def _expression(source: str) -> ast.expr:
    try:
        return ast.parse(source, mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source!r}") from error


def _body(tokens: Iterator[tuple[str, str]], ends: tuple[str, ...]) -> tuple[tuple, tuple[str, str] | None]:
    """Nodes up to one of the ``ends`` tags, and that tag."""
    nodes = []
    for word, rest in tokens:
        if word in ends:
            return tuple(nodes), (word, rest)
        if word == "text":
            nodes += [Text(rest)] if rest else []
        elif word == "output":
            nodes.append(Output(_expression(rest)))
        elif word == "for":
            names = re.fullmatch(r"(\w+)\s+in\s+(\w+)", rest)
            if not names:
                raise TemplateError(f"a loop reads 'for NAME in NAME', not {rest!r}")
            nodes.append(Loop(names[1], names[2], _body(tokens, ("endfor",))[0]))
        elif word == "if":
            nodes.append(_choice(tokens, rest))
        elif word == "generation":
            nodes.append(Generation(_body(tokens, ("endgeneration",))[0]))
        else:
            raise TemplateError(f"unknown or misplaced tag {word!r}")
    if ends:
        raise TemplateError(f"the template ends before {ends[-1]!r}")
    return tuple(nodes), None


def _choice(tokens: Iterator[tuple[str, str]], test: str) -> Choice:
    then, (word, rest) = _body(tokens, ("elif", "else", "endif"))
    otherwise = (_choice(tokens, rest),) if word == "elif" else _body(tokens, ("endif",))[0] if word == "else" else ()
    return Choice(_expression(test), then, otherwise)


class _Compiler:
    def __init__(self, functions: Mapping[str, Callable]):
        self.functions = functions

    def value(self, node: ast.expr, names: frozenset[str]) -> tuple[bool, object]:
        """(True, value) of a constant expression, else (False, closure over the variables)."""
        parts: list[ast.expr]
        match node:
            case ast.Constant(value=str() | int() as constant):
                return True, constant
            case ast.Name(id=name) if name in names:
                return False, operator.itemgetter(name)
            case ast.Attribute(value=ast.Name(id=name), attr=field) if name in names:
                return False, lambda variables: variables[name][field]
            case ast.BinOp(op=ast.Add()):
                parts, apply = [node.left, node.right], operator.add
            case ast.UnaryOp(op=ast.Not()):
                parts, apply = [node.operand], operator.not_
            case ast.Compare(ops=[op]) if type(op) in _COMPARE:
                parts, apply = [node.left, *node.comparators], _COMPARE[type(op)]
            case ast.Call(func=ast.Name(id=name), keywords=[]) if name in self.functions:
                parts, apply = node.args, self.functions[name]
            case ast.BoolOp():
                return self._either(node, names)
            case ast.IfExp():
                known, test = self.value(node.test, names)
                if known:
                    return self.value(node.body if test else node.orelse, names)
                then, otherwise = self.closure(node.body, names), self.closure(node.orelse, names)
                return False, lambda variables: then(variables) if test(variables) else otherwise(variables)
            case _:
                raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")
        values = [self.value(part, names) for part in parts]
        if all(known for known, _ in values):
            return True, apply(*[value for _, value in values])
        closures = [_constant(value) if known else value for known, value in values]
        if len(closures) == 2:
            left, right = closures
            return False, lambda variables: apply(left(variables), right(variables))
        return False, lambda variables: apply(*[closure(variables) for closure in closures])

    def _either(self, node: ast.BoolOp, names: frozenset[str]) -> tuple[bool, object]:
        """``and`` stops at the first false value, ``or`` at the first true one."""
        stop = isinstance(node.op, ast.Or)
        known, first = self.value(node.values[0], names)
        rest = node.values[1] if len(node.values) == 2 else ast.BoolOp(node.op, node.values[1:])
        if known:
            return (True, first) if bool(first) == stop else self.value(rest, names)
        second = self.closure(rest, names)
        return False, lambda variables: value if bool(value := first(variables)) == stop else second(variables)

    def closure(self, node: ast.expr, names: frozenset[str]) -> Value:
        known, value = self.value(node, names)
        return _constant(value) if known else value

    def fold(self, nodes: Iterable, names: frozenset[str]) -> list:
        """Constant outputs as text, constant choices resolved, and neighbouring texts joined."""
        folded: list = []
        for node in nodes:
            new = [node]
            if isinstance(node, Output) and (value := self.value(node.value, names))[0]:
                new = [Text(str(value[1]))]
            elif isinstance(node, Choice) and (value := self.value(node.test, names))[0]:
                new = self.fold(node.then if value[1] else node.otherwise, names)
            for one in new:
                if isinstance(one, Text) and folded and isinstance(folded[-1], Text):
                    folded[-1] = Text(folded[-1].text + one.text)
                else:
                    folded.append(one)
        return folded

    def body(self, nodes: Iterable, names: frozenset[str], inside: bool = False) -> Renderer:
        parts = [self.node(node, names, inside) for node in self.fold(nodes, names)]
        if len(parts) == 1:
            return parts[0]

        def render(variables: dict, learnt: bool) -> Iterator[Piece]:
            for part in parts:
                yield from part(variables, learnt)

        return render

    def node(self, node, names: frozenset[str], inside: bool) -> Renderer:
        match node:
            case Text(text):
                return lambda variables, learnt: iter(((text, learnt),))
            case Output(expression):
                value = self.closure(expression, names)
                return lambda variables, learnt: iter(((str(value(variables)), learnt),))
            case Generation(nodes):
                body = self.body(nodes, names, inside)
                return lambda variables, learnt: body(variables, True)
            case Choice(expression, nodes, others):
                test, then, otherwise = self.closure(expression, names), self.body(nodes, names, inside), self.body(others, names, inside)
                return lambda variables, learnt: (then if test(variables) else otherwise)(variables, learnt)
            case Loop(name, over, nodes):
                if over not in names:
                    raise TemplateError(f"unknown name {over!r}")
                body = self.body(nodes, names | {name, "loop"}, True)

                def render(variables: dict, learnt: bool) -> Iterator[Piece]:
                    for loop, item in _rounds(variables[over]):
                        yield from body({**variables, name: item, "loop": loop}, learnt)
                        if not inside:
                            yield None

                return render
        raise TypeError(node)


def _constant(value: object) -> Value:
    return lambda variables: value


def _rounds(items: Iterable) -> Iterator[tuple[dict, object]]:
    """Each item with its place; items are taken as they come, one ahead."""
    items, index = iter(items), 0
    ahead = next(items, items)
    while ahead is not items:
        item, ahead, index = ahead, next(items, items), index + 1
        yield {"index": index, "first": index == 1, "last": ahead is items}, item


def compile_template(template: str, names: Iterable[str] = ("messages",), functions: Mapping[str, Callable] | None = None) -> Callable[..., Iterator[Piece]]:
    """A function that renders the template piece by piece for the variables given by keyword.

    Pieces are made as they are asked for, so a loop over an iterator needs memory for one item.
    """
    render = _Compiler(functions or {}).body(parse(template), frozenset(names))
    return lambda **variables: render(variables, False)
