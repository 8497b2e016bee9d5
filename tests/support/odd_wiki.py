"""Generate a small random wiki dataset with a high proportion of edge cases.

All data is synthetic, and the dumps and link titles are deliberately corrupted.
"""

from __future__ import annotations

from itertools import count
from random import Random
from xml.sax.saxutils import escape, quoteattr

from tests.support import rows

TITLES = [
    *(
        "Cinéma",
        "CINÉMA SURRÉALISTE",
        "Cinéma surréaliste",
        "L'aube du cinéma surréaliste",
    ),
    *(
        "Cinéma",
        "cinema",
        "Cinéma_surréaliste",
        "Cinéma: le retour",
        "Hub",
        "Åvel de Ré",
    ),
    *(
        "a),(b",
        "100% vrai",
        "back\\slash",
        'say "oui"; non',
        "Жулвора жулвора",
        "한글 😀 ٣",
        "…",
    ),
    *(" padded ", "two\nlines", "R&D <x>", "Débat"),
]
PREFIXES = {0: "", 1: "Débat:", 4: "Cinéma:", 14: ""}
CONTRIBUTORS = [
    *(rows.ANA, rows.ANA, rows.BEN, rows.BEN, rows.CLEO, rows.VISITOR, rows.HIDDEN),
    *(
        ("Ana", 0, None),
        ("ana", 1, None),
        ("", 7, None),
        ("Ａ", 8, None),
        ("😀Bot", 9, None),
    ),
    *(("192.0.2.4", None, None), (None, 5, None), ("Ben", 2, "2001:db8::1")),
]
INVALID_TIMESTAMPS = [
    *(
        "inconnu",
        "2015-02-30T10:00:00Z",
        "0000-00-00T00:00:00Z",
        "2019-01-01T24:00:00Z",
    ),
    *(
        "2016-12-31T23:59:60Z",
        "2019-01-01 10:00:00",
        "2019-1-1T1:00:00Z",
        "2019-01-01T10:00:00Z\n",
    ),
]
KEYWORDS = [
    *(
        None,
        "",
        " ",
        "cinéma",
        "CiNéma",
        "cinéma surréaliste",
        "cin_ma",
        "%",
        "_",
        "a%b",
        "l'",
    ),
    *("\\", "k\\s", "),(", "100%", "ÅVEL", "o\nl", "o_l", "글 _ ", "no such title"),
]
SIZES = [None, -911, 0, 10, 250, 251, 4000]
NEW_YEAR_OFFSETS = [-34_214_400, -2_678_400, -97_286_400, 28_944_000]
EDIT_GAP_SECONDS = [-1, 0, 1, 900, 1800, 1801, 3600, 3601, 5402, -40 * 86_400]

XML_CORRUPTIONS = [
    ("</title>", " & co</title>"),
    ("</revision>", ""),
    ("<ns>", "<ns>x"),
    ("<id>", "<id>99999999999999999999"),
    ("title>", "heading>"),
    ("timestamp>", "time>"),
    ("<text ", "<body "),
    ("contributor", "author"),
    ('bytes="', 'bytes="env. '),
    ("<parentid>", "<parentid>1."),
    ('<text id="7"', '<text id=""'),
]
EDGE_CASE_TUPLES = [
    *(
        b"(1,NULL,'No_namespace',0)",
        b"(1,0,NULL,0)",
        b"(1,0,'Three')",
        b"(1,0,'Five',0,0)",
    ),
    *(
        b"(2,0,'Bad_\xe9_byte',0)",
        b"(2,0,'\xed\xa0\x80',0)",
        b"(99999999999999999999,0,'Big',0)",
    ),
    *(
        b"(-3,-1,'',0)",
        b"(3,0,'ends\\\\',0)",
        b"(3,0,'x\\',0),(4,0,\\'y',0)",
        b"(3,0,'a\rb\\n',0)",
    ),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    pages = _pages(rng)
    links = [_random_link(rng, pages) for _ in range(400)]
    revision_feed = _generate_revision_feed(rng, pages)
    return {
        "page_history": pages,
        "page_link": links + rng.sample(links, 40) + _near_duplicate_links(links),
        "revision_feed": revision_feed,
        "link_feed": _generate_link_feed(rng, pages, links),
        "history_dump": _generate_history_dump(rng),
        "link_dump": _generate_link_dump(rng),
        "topic_list": [
            {"topic_id": n, "keyword": keyword} for n, keyword in enumerate(KEYWORDS)
        ],
        "account_label": [
            {"account_id": n, "username": name, "is_bot": n % 3 == 0}
            for n, name in enumerate(["😀Bot", "Ana", "Ben", "Cléo", "ana", "Nobody"])
        ],
    }


def _pages(rng: Random) -> list[dict]:
    revision_ids = count(1000)
    pages = []
    for p_id in range(-3, 70):
        history = []
        for _ in range(120 if p_id == 5 else rng.choice([0, 1, 2, 3, 6, 12])):
            r_id = (
                history[0]["r_id"]
                if history and rng.random() < 0.05
                else next(revision_ids)
            )
            timestamp = rows.format_feed_timestamp(
                rng.choice(NEW_YEAR_OFFSETS) + rng.choice(EDIT_GAP_SECONDS)
            )
            history.append(
                rows.revision(
                    r_id,
                    rng.choice(CONTRIBUTORS),
                    (
                        rng.choice(INVALID_TIMESTAMPS)
                        if rng.random() < 0.15
                        else timestamp
                    ),
                    rng.choice(SIZES),
                    r_parent_id=rng.choice(
                        [r_id - 1] * 4 + [r_id - 2, r_id, None, -911, 2]
                    ),
                    r_sha1=rng.choice(["a", "a", "b", "b", "", None]),
                    r_comment=rng.choice([None, "", "  padded ", "two\nlines"]),
                )
            )
        namespace = rng.choice([0, 0, 0, *PREFIXES])
        title = rng.choice(TITLES) if rng.random() < 0.6 else f"Page {p_id}"
        pages.append(
            rows.page(p_id, PREFIXES[namespace] + title, *history, namespace=namespace)
        )
    return pages


def _random_link(rng: Random, pages: list[dict]) -> dict:
    target = rng.choice(pages)
    title = target["p_title"].removeprefix(PREFIXES[target["p_namespace"]])
    title = rng.choice(
        [title.replace(" ", "_")] * 6 + [title, title.upper(), _to_mojibake(title)]
    )
    namespace = rng.choice([target["p_namespace"]] * 8 + [0, -1])
    return rows.link(rng.randrange(-5, 50), title, namespace, rng.choice([0, 1]))


def _near_duplicate_links(links: list[dict]) -> list[dict]:
    """Return links for extra source pages whose link sets are exact or near duplicates."""
    base_links = [row for row in links if row["pl_from"] in (1, 2)]
    return [
        {**row, "pl_from": 60 + offset // 2}
        for offset in (0, 2, 6)
        for row in base_links[offset:]
    ]


def _sql_escape(title: str) -> str:
    return title.replace("\\", "\\\\").replace("'", "\\'").replace('"', '\\"')


def _to_mojibake(title: str) -> str:
    return _sql_escape(title).encode().decode("latin-1")


def _random_timestamp(rng: Random) -> int:
    """Return an offset in seconds near one of two midnights, often on a five-minute boundary."""
    boundary = rng.choice([0, 86_400]) + 300 * rng.randrange(-25, 25)
    return boundary + rng.choice([0, 0, 1, -1])


def _redelivered(rng: Random, feed: list[dict]) -> list[dict]:
    feed = feed + rng.sample(feed, len(feed) // 5)
    return rng.sample(feed, len(feed))


def _generate_revision_feed(rng: Random, pages: list[dict]) -> list[dict]:
    page_id_by_revision = {
        r["r_id"]: page["p_id"] for page in pages for r in page["p_revisions"]
    }
    keys = rng.sample(sorted(page_id_by_revision.items()), 25)
    keys += [(r_id, rng.choice([5, 6, rng.randrange(80)])) for r_id in range(500, 750)]
    feed = [
        rows.make_feed_revision(
            r_id,
            p_id,
            _random_timestamp(rng),
            rng.choice(CONTRIBUTORS),
            rng.choice(TITLES) if p_id % 3 else "Same title",
            delay=rng.choice([0, 3600, 3600.5, 200_000]),
            size=rng.choice(SIZES),
            **(
                {"r_timestamp": rng.choice(INVALID_TIMESTAMPS)}
                if rng.random() < 0.1
                else {}
            ),
        )
        for r_id, p_id in keys
    ]
    return _redelivered(rng, feed)


def _generate_link_feed(
    rng: Random, pages: list[dict], links: list[dict]
) -> list[dict]:
    candidate_links = rng.sample(links, 40) + [
        _random_link(rng, pages) for _ in range(30)
    ]
    candidate_links += [
        {**_random_link(rng, pages), "pl_from": rng.choice([5, 6])} for _ in range(50)
    ]
    feed = [
        rows.make_link_change(
            change_id,
            _random_timestamp(rng) + rng.choice([0, 0, 0.5]),
            rng.choice(["add", "add", "remove", "remove", "ADD", "touch"]),
            rng.choice(candidate_links),
        )
        for change_id in range(250)
    ]
    return _redelivered(rng, feed)


def _generate_revision_xml(rng: Random, r_id: int) -> str:
    username, account_id, ip = rng.choice(CONTRIBUTORS)
    fields = {"username": username and escape(username), "id": account_id, "ip": ip}
    contributor_xml = "".join(
        f"<{tag}>{text}</{tag}>" for tag, text in fields.items() if text is not None
    )
    element_variants = [
        [f"<id>{r_id}</id>"],
        ["", "<parentid />", f"<parentid>{r_id - 1}</parentid>"],
        [
            f"<timestamp>{ts}</timestamp>"
            for ts in (rows.format_feed_timestamp(r_id), rng.choice(INVALID_TIMESTAMPS))
        ],
        [f"<contributor>{contributor_xml}</contributor>"] * 5
        + ['<contributor deleted="deleted" />'],
        ["", "<minor />", "<minor>1</minor>"],
        [
            "",
            "<comment></comment>",
            '<comment deleted="deleted" />',
            "<comment> </comment>",
        ]
        + ["<comment> l&#039;a &amp;\n&lt;page&gt; é </comment>"],
        [
            "",
            "<origin><id>x</id></origin>",
            "<model>wikitext</model><format>text/x</format>",
        ],
        ['<text bytes="12" id="7" />', '<text id="7" />', '<text deleted="deleted" />'],
        ["", "<sha1 />", "<sha1>abc</sha1>"],
    ]
    return "\n      ".join(
        ["    <revision>", *map(rng.choice, element_variants), "</revision>\n"]
    )


def _generate_page_xml(rng: Random, p_id: int) -> str:
    namespace = rng.choice([0, 0, 1])
    titles = [*TITLES, *(f"Alias {n}" for n in range(30))]
    target = quoteattr(rng.choice(titles))
    redirect = rng.choice([""] * 2 + [f"<redirect title={target} />"] * 3)
    xml = (
        f"<title>{escape(PREFIXES[namespace] + rng.choice(titles))}</title>\n"
        f"<ns>{namespace}</ns><id>{p_id}</id>{redirect if p_id % 17 else '<redirect />'}\n"
        + "".join(
            _generate_revision_xml(rng, 10 * p_id + n)
            for n in range(rng.choice([0, 1, 2, 5]))
        )
    )
    if rng.random() < 0.3:
        xml = xml.replace(*rng.choice(XML_CORRUPTIONS))
    return f"  <page>\n{xml}  </page>\n"


def _generate_history_dump(rng: Random) -> list[dict]:
    pages = [_generate_page_xml(rng, rng.randrange(1, 110)) for _ in range(130)]
    files = [
        ("a.xml", "0.10", pages[:70]),
        ("b [é] 5%+.xml", "0.10", pages[60:100]),
        ("c.xml", "0.11", pages[95:120]),
        ("_empty.xml", "0.10", []),
        ("d.xml.tmp", "0.10", pages[120:]),
    ]
    fragments = [
        (name, text)
        for name, version, content in files
        for text in (build_export_header(version), *content, "</export>\n")
    ]
    dump_rows = [
        {"piece_id": n, "file_name": name, "xml_text": text}
        for n, (name, text) in enumerate(fragments)
    ]
    return rng.sample(dump_rows, len(dump_rows))


def build_export_header(version: str = "0.10") -> str:
    return (
        f'<export xmlns="http://wiki.example/xml/export-{version}/">\n  <siteinfo />\n'
    )


def _generate_insert_statement(rng: Random) -> bytes:
    def generate_tuple() -> bytes:
        if rng.random() < 0.15:
            return rng.choice(EDGE_CASE_TUPLES)
        title = _sql_escape(rng.choice(TITLES).replace(" ", "_").replace("\n", ""))
        return f"({rng.randrange(1, 110)},{rng.choice([0, 0, 1])},'{title}',0)".encode()

    line = b"INSERT INTO `pagelinks` VALUES "
    line += b",".join(generate_tuple() for _ in range(rng.randrange(1, 12))) + b";"
    corrupted_lines = [
        b" \t" + line + b" \r",
        b"-- " + line,
        line.lower(),
        b"",
        line[:-1],
        line[:31],
    ]
    corrupted_lines += [
        line[: rng.randrange(len(line))],
        line.replace(b"links`", b"links_old`"),
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.5 else line


def _generate_link_dump(rng: Random) -> list[dict]:
    file_names = ["a.sql", "a.sql", "b c.sql", "a.sql.bak"]
    lines = [
        (rng.choice(file_names), _generate_insert_statement(rng)) for _ in range(160)
    ]
    lines += [*lines[:10], ("comments.sql", b"-- nothing here")]
    return [
        {"line_id": n, "file_name": name, "line_bytes": line}
        for n, (name, line) in enumerate(lines)
    ]
