"""A compiler for chat templates: parse to a syntax tree, fold constants, generate closures.

The syntax is similar to Jinja::

    {{ expression }}   {# comment #}   {% set name = expression %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}
    {% generation %} what the model is trained to write {% endgeneration %}

A ``-`` inside a tag delimiter strips the whitespace on that side. Expressions support literals,
lists, names, ``a.b``, ``a[b]``, ``+``, ``-``, ``%``, comparisons, ``in``, ``and``, ``or``, ``not``,
``a if b else c`` and the ``FUNCTIONS``. A message has ``role`` and ``content``; ``loop`` has
``index``, ``index0``, ``first``, ``last`` and ``length``; ``add_generation_prompt`` is a boolean.

Templates are sandboxed. Nothing is passed to ``eval``, dot notation looks up keys and never
attributes, and the only loop is a top-level one over the messages, with no state between turns.
This also allows a long conversation to be rendered in independent chunks.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

FUNCTIONS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "length": len,
    "text": str,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^'"]"""
_TAG = re.compile(
    rf"(\{{\{{(?:{_QUOTED})*?\}}\}}|\{{%(?:{_QUOTED})*?%\}}|\{{#.*?#\}})", re.DOTALL
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


@dataclass(frozen=True)
class Node:
    """A node of the syntax tree.

    Expression kinds are ``constant``, ``name``, ``apply`` and ``choose`` (condition, then, else).
    Statement kinds are ``block``, ``emit``, ``set``, ``if`` (same children as ``choose``), ``for``
    and ``generation``.
    """

    kind: str
    value: object = None
    children: tuple["Node", ...] = ()


@dataclass
class RenderBuffer:
    """Rendered text fragments, their total length, and the spans of the generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


Closure = Callable[[dict, RenderBuffer], object]


class Template:
    """A compiled template. ``constants`` are names whose values are known at compile time."""

    def __init__(
        self, source: str, constants: Mapping[str, object] | None = None
    ) -> None:
        all_constants = {
            "true": True,
            "false": False,
            "add_generation_prompt": False,
            **(constants or {}),
        }
        tree = parse(source)
        top_level_kinds = [node.kind for node in tree.children]
        if (
            top_level_kinds.count("for") != 1
            or sum(node.kind == "for" for node in _walk(tree)) != 1
        ):
            raise TemplateError("a template needs exactly one loop, at the top level")
        assigned_names = {"loop"} | {
            node.value for node in _walk(tree) if node.kind in ("set", "for")
        }
        used_names = {node.value for node in _walk(tree) if node.kind == "name"}
        if invalid_names := (used_names - assigned_names - all_constants.keys()) | (
            assigned_names & all_constants.keys()
        ):
            raise TemplateError(
                f"unknown names or assigned constants: {sorted(invalid_names)}"
            )

        self.tree = fold_constants(tree, all_constants)
        nodes = self.tree.children
        loop_index = [node.kind for node in nodes].index("for")
        self._variable = nodes[loop_index].value
        self._turn = compile_node(nodes[loop_index].children[0])
        self._opening = compile_node(Node("block", children=nodes[:loop_index]))
        self._closing = compile_node(Node("block", children=nodes[loop_index + 1 :]))

    def render(
        self,
        messages: Sequence[Mapping[str, str]],
        offset: int = 0,
        total: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render a conversation and return its text and generation spans, in code points.

        To render a single chunk, pass the ``offset`` of its first message and the ``total`` number
        of messages in the conversation.
        """
        total = len(messages) if total is None else total
        scope, output = {}, RenderBuffer()
        self._opening(scope, RenderBuffer() if offset else output)
        for index, message in enumerate(messages, offset):
            position = {"index0": index, "index": index + 1, "length": total}
            loop = position | {"first": index == 0, "last": index + 1 == total}
            self._turn(scope | {self._variable: message, "loop": loop}, output)
        if offset + len(messages) == total:
            self._closing(scope, output)
        return "".join(output.pieces), output.spans


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    return _parse_block(_tokenize(source), ("",))[0]


def fold_constants(node: Node, constants: Mapping[str, object]) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text nodes."""
    if node.kind == "name" and node.value in constants:
        return Node("constant", constants[node.value])
    if node.kind in ("if", "choose"):
        condition = fold_constants(node.children[0], constants)
        if condition.kind == "constant":
            return fold_constants(node.children[1 if condition.value else 2], constants)
        return Node(
            node.kind,
            None,
            (
                condition,
                *(fold_constants(branch, constants) for branch in node.children[1:]),
            ),
        )
    children = [fold_constants(child, constants) for child in node.children]
    if node.kind == "apply" and all(child.kind == "constant" for child in children):
        return Node("constant", _call(node.value, [child.value for child in children]))
    if node.kind == "block":
        nested, children = children, []
        for child in (inner for outer in nested for inner in _statements(outer)):
            if children and _is_text(child) and _is_text(children[-1]):
                child = _text_node(
                    f"{children.pop().children[0].value}{child.children[0].value}"
                )
            children.append(child)
    return Node(node.kind, node.value, tuple(children))


def compile_node(node: Node) -> Closure:
    """Compile a node to a closure that evaluates the expression or executes the statement."""
    value = node.value
    children = [compile_node(child) for child in node.children]

    def eval_constant(scope: dict, output: RenderBuffer) -> object:
        return value

    def eval_name(scope: dict, output: RenderBuffer) -> object:
        return _call(operator.getitem, [scope, value])

    def eval_call(scope: dict, output: RenderBuffer) -> object:
        return _call(value, [child(scope, output) for child in children])

    def eval_conditional(scope: dict, output: RenderBuffer) -> object:
        return children[1 if children[0](scope, output) else 2](scope, output)

    def exec_block(scope: dict, output: RenderBuffer) -> None:
        for child in children:
            child(scope, output)

    def exec_emit(scope: dict, output: RenderBuffer) -> None:
        output.pieces.append(str(children[0](scope, output)))
        output.length += len(output.pieces[-1])

    def exec_set(scope: dict, output: RenderBuffer) -> None:
        scope[value] = children[0](scope, output)

    def exec_generation(scope: dict, output: RenderBuffer) -> None:
        start = output.length
        num_prior_spans = len(output.spans)
        children[0](scope, output)
        output.spans[num_prior_spans:] = [(start, output.length)]

    expressions = {
        "constant": eval_constant,
        "name": eval_name,
        "apply": eval_call,
        "choose": eval_conditional,
    }
    statements = {
        "block": exec_block,
        "emit": exec_emit,
        "set": exec_set,
        "if": eval_conditional,
    }
    return (expressions | statements | {"generation": exec_generation})[node.kind]


def _call(function: Callable, arguments: list) -> object:
    try:
        return function(*arguments)
    except (TypeError, LookupError, ArithmeticError) as error:
        raise TemplateError(f"cannot evaluate an expression: {error!r}") from error


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _walk(child)


def _statements(node: Node) -> tuple[Node, ...]:
    return node.children if node.kind == "block" else (node,)


def _text_node(text: str) -> Node:
    return Node("emit", children=(Node("constant", text),))


def _is_text(node: Node) -> bool:
    return node.kind == "emit" and node.children[0].kind == "constant"


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(keyword, content)`` tokens; ``{text}`` and ``{emit}`` mark those with no keyword."""
    parts = ["", *_TAG.split(source), ""]
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        text = text.rstrip() if tag[2:3] == "-" else text
        if text:
            yield "{text}", text
        tag_body = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "{emit}", tag_body
        elif tag.startswith("{%"):
            keyword, content = re.fullmatch(
                r"(\w*)\s*(.*)", tag_body, re.DOTALL
            ).groups()
            yield keyword or tag, content
    yield "", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]], end_keywords: tuple[str, ...]
) -> tuple[Node, str, str]:
    """Parse up to one of ``end_keywords``; return the block and that tag's keyword and content."""
    nodes = []
    while True:
        keyword, content = next(tokens)
        if keyword in end_keywords:
            return Node("block", children=tuple(nodes)), keyword, content
        if keyword == "{text}":
            nodes.append(_text_node(content))
        elif keyword == "{emit}":
            nodes.append(Node("emit", children=(_parse_expression(content),)))
        elif keyword == "if":
            nodes.append(_parse_if(tokens, content))
        elif keyword == "generation":
            nodes.append(
                Node("generation", None, _parse_block(tokens, ("endgeneration",))[:1])
            )
        elif keyword == "for" and (
            match := re.fullmatch(r"(\w+)\s+in\s+messages", content)
        ):
            nodes.append(Node("for", match[1], _parse_block(tokens, ("endfor",))[:1]))
        elif keyword == "set" and (
            match := re.fullmatch(r"(\w+)\s*=(.+)", content, re.DOTALL)
        ):
            nodes.append(Node("set", match[1], (_parse_expression(match[2]),)))
        else:
            unexpected = f"{keyword} {content}".strip() or "the end"
            raise TemplateError(
                f"expected a statement or {end_keywords[-1] or 'the end'}, not {unexpected}"
            )


def _parse_if(tokens: Iterator[tuple[str, str]], condition: str) -> Node:
    then_branch, end_keyword, content = _parse_block(tokens, ("elif", "else", "endif"))
    if end_keyword == "elif":
        else_branch = _parse_if(tokens, content)
    else:
        else_branch = (
            _parse_block(tokens, ("endif",))[0]
            if end_keyword == "else"
            else Node("block")
        )
    return Node("if", children=(_parse_expression(condition), then_branch, else_branch))


def _parse_expression(source: str) -> Node:
    try:
        return _convert_ast(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error


def _convert_ast(tree: ast.expr) -> Node:
    """Convert a Python expression AST to a template node, rejecting unsupported syntax."""

    def make_call(function: Callable, *arguments: ast.expr) -> Node:
        return Node("apply", function, tuple(map(_convert_ast, arguments)))

    match tree:
        case ast.Constant(str() | int() as value):
            return Node("constant", value)
        case ast.Name(name):
            return Node("name", name)
        case ast.List(items):
            return make_call(lambda *values: values, *items)
        case ast.Attribute(container, key) if not key.startswith("_"):
            return make_call(operator.getitem, container, ast.Constant(key))
        case ast.Subscript(container, key):
            return make_call(operator.getitem, container, key)
        case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
            return make_call(FUNCTIONS[name], argument)
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return make_call(_OPERATORS[type(op)], operand)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return make_call(_OPERATORS[type(op)], left, right)
        case ast.IfExp(condition, then_branch, else_branch):
            return Node(
                "choose",
                children=tuple(
                    map(_convert_ast, (condition, then_branch, else_branch))
                ),
            )
        case ast.BoolOp(op, [first, *others]):
            rest = (
                _convert_ast(ast.BoolOp(op, others))
                if others[1:]
                else make_call(bool, others[0])
            )
            is_or = isinstance(op, ast.Or)
            branches = (
                (Node("constant", True), rest)
                if is_or
                else (rest, Node("constant", False))
            )
            return Node("choose", children=(_convert_ast(first), *branches))
    raise TemplateError(f"not part of the template language: {ast.unparse(tree)}")
