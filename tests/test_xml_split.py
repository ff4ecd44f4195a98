"""Test that split and whole-file XML reads produce the same results. Corrupt inputs are synthetic."""

import random
from datetime import datetime
from xml.etree.ElementTree import tostring

import pytest

from stockweave import tables
from stockweave.feeds import FLAG_FEED
from stockweave.plans.imports import import_inbox
from stockweave.plans.syncs import RunOptions
from stockweave.session import session_settings
from stockweave.sources import inbox
from stockweave.sources.store import TableStore
from stockweave.sources.xml_document import iter_elements, syntax_problem
from tests.helpers import collect_dicts, collect_tuples

XML_SNIPPETS = [
    '<line id_1c="арт" note="a/>b"/>',
    "<line\r\n id_1c='\"'><price>1</price></line >",
    '<line id_1c="outer"><line id_1c="inner"/><line id_1c="inner"/><price>2</price></line>',
    "<line><!-- <line/> <line/> --><price>3</price></line>",
    "<delete><line/><line/>true</delete>",
    "<!-- <line> ]]> <line> <![CDATA[ <line/> </lines> -->",
    "<![CDATA[ <line> --> <line> <!-- <line/> ]]>",
    "<?note <line> <line> <line/> ?>",
    " --> ?> &amp; ",
]
MALFORMED_FRAGMENTS = [
    b"&",
    b"<line>",
    b"</lines>",
    b"<!--",
    b"\x01",
    b"\0",
    b"</data><data>",
    b"<line",
]


def document(rng):
    def generate_content(depth):
        snippets = rng.choices(
            XML_SNIPPETS, [8, 8, 1, 1, 1, 1, 1, 1, 1], k=rng.randint(1, 10)
        )
        for _ in range(depth):
            snippets.insert(
                rng.randrange(len(snippets)),
                f'<lines\n n=">">{generate_content(depth - 1)}</lines>',
            )
        return "".join(snippets)

    encoding = rng.choice(["utf-8", "utf-8-sig", "windows-1251"])
    declaration = f'<?xml version="1.0" encoding="{encoding.removesuffix("-sig")}"?>'
    return f"{declaration}<!-- <line/> <!DOCTYPE a> --><data>{generate_content(2)}</data>\n".encode(
        encoding
    )


def corrupt_content(rng, content):
    offset = rng.randrange(1, len(content))
    return content[:offset] + rng.choice(
        [b"", rng.choice(MALFORMED_FRAGMENTS) + content[offset:]]
    )


def parse_parts(*parts):
    """Parse (content, line offset) pairs and return the first syntax error, or all records and headers if valid."""
    errors = (
        syntax_problem(memoryview(content), line_offset)
        for content, line_offset in parts
    )
    elements = (
        element
        for content, _ in parts
        for element in iter_elements(memoryview(content), {"line", "delete"})
    )
    return next(filter(None, errors), None) or list(map(tostring, elements))


@pytest.fixture
def tiny_pieces(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.maxPartitionNum": "6",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with session_settings(spark, settings):
        yield


def test_split_and_whole_file_reads_produce_same_reports_and_rejects(
    spark, tmp_path, tiny_pieces, monkeypatch
):
    records = [f'<line id_1c="p{i}" it_ya="{i != 50 or 0}"/>' for i in range(60)]
    namespaced_xml = '<other xmlns="urn:other"><line/><line/><line/><line/><line/></other><line xmlns="urn:other"/>'
    export_xml = "\n".join(
        ['<data\n><info_update date="today"/>', namespaced_xml, *records, "</data>"]
    )
    for delivery_id, text in enumerate(
        [export_xml, export_xml.replace('"p40"', '"p40'), export_xml[:-200]]
    ):
        (tmp_path / "inbox" / str(delivery_id)).mkdir(parents=True)
        (tmp_path / "inbox" / str(delivery_id) / "prod_dop.xml").write_text(text)

    def run_import(split_threshold):
        monkeypatch.setattr(inbox, "LARGE_FILE_BYTES", split_threshold)
        store = TableStore(spark, str(tmp_path / f"store-{split_threshold}"))
        import_inbox(
            store,
            str(tmp_path / "inbox"),
            RunOptions(datetime(2025, 2, 1)),
            [FLAG_FEED],
        )
        reports_df = (
            store.read(tables.REPORTS).drop("finished_at").orderBy("delivery_id")
        )
        return collect_dicts(reports_df), collect_dicts(store.read(tables.REJECTS))

    reports, rejects = run_import(split_threshold=1000)
    assert (reports, rejects) == run_import(split_threshold=10**6)
    assert [reject["record_no"] for reject in rejects] == [56]
    assert reports[1]["fatal_error"]["message"].endswith("line 44")


def test_large_file_is_imported_as_single_feed(
    store, tmp_path, tiny_pieces, monkeypatch
):
    monkeypatch.setattr(inbox, "LARGE_FILE_BYTES", 1000)
    flag_values = ["maybe" if i == 150 else "true" for i in range(200)]
    lines = [
        f'<line id_1c="p{i}" it_ya="{value}"/>' for i, value in enumerate(flag_values)
    ]
    lines[70] += "<delete>true</delete>"
    export_xml = f"<data>{''.join(lines)}<delete>false</delete></data>"
    inbox_dir = tmp_path / "inbox"
    for delivery_id, text in enumerate(
        ['<d><line id_1c="old" it_ya="true"/></d>', export_xml, export_xml[:-9]]
    ):
        (inbox_dir / str(delivery_id)).mkdir(parents=True)
        (inbox_dir / str(delivery_id) / "prod_dop.xml").write_text(text)
    (inbox_dir / "2" / "stray.xml").write_text(export_xml)
    import_inbox(store, str(inbox_dir), RunOptions(datetime(2025, 2, 1)), [FLAG_FEED])

    reports_df = store.read(tables.REPORTS)
    assert collect_tuples(
        reports_df, "delivery_id", "status", "products_parsed", "metrics.db_deleted"
    ) == [
        (0, "success", 1, 0),
        (1, "completed_with_errors", 199, 1),
        (2, "failed", 0, None),
    ]
    assert collect_tuples(store.read(tables.REJECTS), "delivery_id", "record_no") == [
        (1, 156)
    ]
    assert collect_tuples(
        store.read(tables.DISPOSITIONS), "delivery_id", "disposition"
    ) == [
        (0, "consumed"),
        (1, "failed"),
        (2, "failed"),
        (2, "unknown"),
    ]
