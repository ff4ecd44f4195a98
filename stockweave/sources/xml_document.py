"""Parse a single XML document inside a Spark task.

Spark's built-in XML reader can't be used for feeds: it returns the records of a truncated file
without an error, which with the delete flag set would remove every row past the truncation point,
and it matches attribute names case-insensitively.
"""

import codecs
import re
from collections.abc import Collection, Iterable, Iterator
from contextlib import suppress
from xml.etree.ElementTree import Element, ParseError, fromstringlist
from xml.parsers import expat

_CHUNK_BYTES = 1 << 16
# Documents up to this size are parsed into a full tree, which is twice as fast as streaming.
_TREE_BYTES = 1 << 23
_DECLARED_ENCODING = re.compile(
    rb"""<\?xml\s[^>]*?encoding\s*=\s*["']([A-Za-z][\w.-]*)["']"""
)


def parse_document(
    content: memoryview, tags: Collection[str], lines_before: int = 0
) -> tuple[str | None, Iterable[Element]]:
    """Return ``(error, elements)`` for a document. A malformed document has no elements.

    See :func:`syntax_problem` and :func:`iter_elements`.
    """
    # ElementTree rewrites namespaced names and rejects a few well-formed documents.
    if len(content) <= _TREE_BYTES and b"xmlns" not in bytes(content):
        with suppress(ParseError, LookupError, ValueError):
            root = fromstringlist(_iter_chunks(content))
            return None, [element for element in root.iter() if element.tag in tags]
    error = syntax_problem(content, lines_before)
    return error, () if error else iter_elements(content, tags)


def syntax_problem(content: memoryview, lines_before: int = 0) -> str | None:
    """Return an error message, or None if ``content`` is exactly one well-formed document.

    For a part of a split file, ``lines_before`` offsets the reported line number to match the file.
    """
    parser = expat.ParserCreate()
    try:
        for chunk in _iter_chunks(content):
            parser.Parse(chunk)
        parser.Parse(b"", True)
    except expat.ExpatError as exc:
        return f"{expat.ErrorString(exc.code)}: line {lines_before + exc.lineno}"
    except UnicodeDecodeError:
        return "the document is not in its declared encoding"
    except (LookupError, ValueError) as exc:
        return str(exc)
    return None


def iter_elements(content: memoryview, tags: Collection[str]) -> Iterator[Element]:
    """Yield the elements of a well-formed document that match ``tags``, in document order.

    Only the matching subtrees are built, so memory usage doesn't grow with document size.
    """
    collector = _ElementCollector(tags)
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = collector.start
    parser.EndElementHandler = collector.end
    parser.CharacterDataHandler = collector.text
    for chunk in _iter_chunks(content):
        parser.Parse(chunk)
        yield from collector.complete
        collector.complete.clear()
    parser.Parse(b"", True)
    yield from collector.complete


class _ElementCollector:
    def __init__(self, names: Collection[str]):
        self.names = names
        self.namespaces = [""]
        self.open = []
        self.started = []
        self.complete = []

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        namespace = attributes.pop("xmlns", self.namespaces[-1])
        self.namespaces.append(namespace)
        is_match = tag in self.names and not namespace
        if is_match or self.open:
            element = Element(f"{{{namespace}}}{tag}" if namespace else tag)
            element.attrib = attributes
            if self.open:
                self.open[-1].append(element)
            if is_match:
                self.started.append(element)
            self.open.append(element)

    def text(self, data: str) -> None:
        """Accumulate the text that precedes the current element's first child."""
        if self.open and not len(element := self.open[-1]):
            element.text = (element.text or "") + data

    def end(self, _: str) -> None:
        self.namespaces.pop()
        if self.open:
            self.open.pop()
            if not self.open:
                self.complete += self.started
                self.started.clear()


def _iter_chunks(content: memoryview) -> Iterator[memoryview | str]:
    """Split a document into chunks, decoding them if it declares an encoding other than UTF-8."""
    chunks = (
        content[pos : pos + _CHUNK_BYTES]
        for pos in range(0, len(content), _CHUNK_BYTES)
    )
    encoding_match = _DECLARED_ENCODING.match(content)
    encoding = encoding_match[1].decode().lower() if encoding_match else "utf-8"
    if encoding == "utf-8":
        return chunks
    if b"<?".decode(encoding) != "<?":
        raise ValueError(f"the document is not in its declared encoding, {encoding}")
    return codecs.iterdecode(map(bytes, chunks), encoding)
