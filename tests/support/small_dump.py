"""Small synthetic history and link dumps whose rankings can be verified by hand."""

from __future__ import annotations

from pathlib import Path

from tests.support.odd_wiki import build_export_header

TOPIC = "Cinéma surréaliste"

_ANA = "<contributor><username>Ana</username><id>1</id></contributor>"
_BEN = "<contributor><username>Ben</username><id>2</id></contributor>"
_CLEO = "<contributor><username>Cléo</username><id>3</id></contributor>"
_BOT = "<contributor><username>Bot</username><id>7</id></contributor>"
_ANONYMOUS_CONTRIBUTOR = "<contributor><ip>192.0.2.4</ip></contributor>"
_DELETED_CONTRIBUTOR = '<contributor deleted="deleted" />'


def page_xml(p_id: int, title: str, *contributors: str, namespace: int = 0) -> str:
    revisions = "".join(
        f"<revision><id>{10 * p_id + n}</id><timestamp>2019-01-01T00:00:00Z</timestamp>"
        f'{contributor}<text bytes="5" id="6" /></revision>\n'
        for n, contributor in enumerate(contributors)
    )
    header = f"<title>{title}</title><ns>{namespace}</ns><id>{p_id}</id>"
    return f"<page>\n{header}\n{revisions}</page>\n"


FIRST_PAGES = [
    page_xml(1, "Cinéma surréaliste", _ANA, _ANONYMOUS_CONTRIBUTOR, _ANA),
    page_xml(2, "Débat:Cinéma surréaliste", _BEN, namespace=1),
    page_xml(3, "Collage", _BEN, _DELETED_CONTRIBUTOR),
]
LATER_PAGES = [
    page_xml(4, "Rêve éveillé", _ANA),
    page_xml(5, "L'Île d'or", _CLEO),
    page_xml(6, "Portail", _BOT),
    page_xml(7, "Empty"),
]
LINKS = (
    r"INSERT INTO `pagelinks` VALUES (1,0,'Collage',0),(1,0,'Rêve_éveillé',0),(1,4,'Portail',0),"
    r"(2,0,'Collage',1),(1,0,'L\'Île_d\'or',0),(4,0,'Cinéma_surréaliste',0),"
    r"(5,0,'Cinéma_surréaliste',0),(3,0,'a),(b',0),(7,0,'Cinéma_surréaliste',0);"
)

# Page 3 matches twice and page 6 across namespaces; links with accents or spaces do not match.
WEIGHTED_RANKING = [
    (1, "Ben", 2, None, 3),
    (2, "Ana", 1, None, 2),
    (3, None, None, None, 2),
    (4, "Bot", 7, None, 1),
    (5, None, None, "192.0.2.4", 1),
]
# Pages 1 to 5 and 7 count once each.
CLEAN_RANKING = [
    (1, "Ana", 1, None, 3),
    (2, "Ben", 2, None, 2),
    (3, "Cléo", 3, None, 1),
    (4, None, None, "192.0.2.4", 1),
    (5, None, None, None, 1),
]


def write_history_dump(path: Path, pages: list[str], version: str = "0.10") -> None:
    path.write_text(
        build_export_header(version) + "".join(pages) + "</export>\n", "utf-8"
    )


def write_raw_dumps(root: Path) -> Path:
    """Write the dumps to the ``demo`` wiki's raw directory and return its path."""
    (raw_dir := root / "demo" / "raw").mkdir(parents=True)
    write_history_dump(raw_dir / "demo-20200201-history1.xml", FIRST_PAGES)
    write_history_dump(raw_dir / "demo-20200201-history2.xml", LATER_PAGES)
    (raw_dir / "demo-20200201-links.sql").write_text(
        f"-- a comment\n{LINKS}\n", "utf-8"
    )
    return raw_dir
