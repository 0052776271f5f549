"""Small edge-case tables. All data, including the malformed JSON and HTML, is synthetic."""

from tests.helpers import (
    make_detail_response,
    make_game,
    make_listing,
    page,
    make_record,
    run,
    make_snapshot_file,
)

SECONDS_PER_DAY = 86_400
LARGE_ID = 2**53 + 1
NAN = float("nan")
OTHER_SECTION_URL = "https://catalog.example/A/"

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "  padded\t",
    "NULL",
    "None",
    "\\N",
    '"',
    '""',
    'say "hi", \\"twice\\"',
    "back\\",
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "\n",
    "#hash",
    "nul\0byte",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
    "\N{GAME DIE} Édition\N{LINE SEPARATOR}",
    "=100%_done",
]

FULL_RECORD = {
    "id": 1,
    "slug": "one",
    "name": 'One "\N{GAME DIE}"',
    "released": "2013-09-17",
    "background_image": None,
    "rating": 0.0,
    "metacritic": 92.0,
    "playtime": "12",
    "parent_platforms": [
        {"platform": {"id": 2, "name": "PlayStation", "slug": "ps"}},
        None,
        {},
        {"platform": None},
        {"platform": {"name": ""}},
    ],
    "genres": [{"id": 5, "name": "RPG"}, {"name": None}, {"name": "RPG"}],
}

RUNS = [
    run(1),
    run(2, first_page=3, started=100),
    run(3, first_page=199, started=100),
    run(4, first_page=201),
    run(5),
    run(6, base_url=OTHER_SECTION_URL, started=-5),
    run(7, first_page=7, page_size=40, started=50),
    run(8, first_page=0, started=60),
    *(run(run_id, started=70) for run_id in range(9, 18)),
]

_duplicate_page = page(1, 2, make_listing(4, 1, 1, 5, 6, 7, 8, 9, LARGE_ID), when=30)
PAGES = [
    page(1, 1, None, status=500, when=-10),
    page(
        1,
        1,
        {
            "results": [
                FULL_RECORD | {"clip": {"description": "inner"}},
                {
                    "description": "listed",
                    "id": 2,
                    "rating": 4.0,
                    "tags": ["a", 1],
                    "note": "[]",
                },
                {"id": 3, "text": 'has "description": inside'},
                {"name": "no id"},
                {},
                {"id": "4"},
                {"id": 40.0},
                {"id": 2**63},
                None,
            ]
        },
    ),
    _duplicate_page,
    _duplicate_page,
    page(1, 3, make_listing(10), when=60),
    page(1, 3, {"detail": "slow down"}, status=429, when=60),
    page(1, 4, make_listing(11)),
    page(2, 2, make_listing(12)),
    page(2, 3, make_listing(1, 10, 1), when=100),
    page(2, 4, {"results": [7, '{"id": 7}', [], {"id": 2}, True, None]}, when=100),
    page(2, 5, {"results": []}),
    page(3, 199, make_listing(1)),
    page(3, 200, make_listing(13, 2)),
    page(3, 201, make_listing(14)),
    page(4, 201, make_listing(15)),
    page(6, 1, make_listing(2, 1)),
    page(6, 3, make_listing(16)),
    page(7, 7, make_listing(1)),
    page(7, 8, make_listing(17), status=206),
    page(8, 0, '{"results": [{"id": 18, "rating": 0.0, "twice": 1, "twice": 2}, ""]}'),
    page(8, 1, make_listing(1)),
    page(9, 1, '{"results": [{"id": 19}]'),
    page(10, 1, '{"results": [{"id": 19}]} trailing'),
    page(11, 1, [make_listing(19)]),
    page(12, 1, {"results": None}),
    page(13, 1, {"results": {"id": 19}}),
    page(14, 1, {"results": '[{"id": 19}]'}),
    page(15, 1, None, status=None),
    page(16, 1, "{'results': [{'id': 19}]}"),
    page(17, 1, ""),
    page(99, 1, make_listing(20)),
]

_duplicate_failure = make_detail_response(5, 60, None, status=503, when=2010)
_duplicate_success = make_detail_response(
    2, 1, {"id": 1, "rating": "4", "metacritic": "n/a"}, when=700
)
DETAILS = [
    make_detail_response(
        1,
        1,
        FULL_RECORD | {"description": "<p>First &amp; best</p>", "tba": False},
        when=1,
    ),
    make_detail_response(
        1, 1, FULL_RECORD | {"description": "<p>Later</p>", "rating": 4}, when=31
    ),
    make_detail_response(1, 2, {"id": 2, "rating": "4.0", "age": {"min": 3}}, when=600),
    make_detail_response(
        1, 3, {"id": 3, "description": None, "age": 3}, when=600.000001
    ),
    make_detail_response(
        1, 4, {"id": 4, "description": "", "age": "3", "playtime": 2**64}, when=29
    ),
    make_detail_response(1, 5, {}, when=30),
    make_detail_response(1, 6, {"id": 6, "description": "fine"}, when=40),
    make_detail_response(1, 6, {"detail": "gone"}, status=404, when=40),
    make_detail_response(1, 7, "[]"),
    make_detail_response(1, 8, '{"id": 8, "description": "cut'),
    make_detail_response(1, 8, None, status=None, when=-1),
    make_detail_response(2, 8, '{"id": 8} {"id": 8}', when=SECONDS_PER_DAY),
    make_detail_response(
        1, LARGE_ID, {"id": LARGE_ID, "metacritic": 92.5, "description": " "}, when=35
    ),
    _duplicate_success,
    _duplicate_success,
    make_detail_response(
        2,
        10,
        FULL_RECORD | {"id": 30, "rating": "4,5", "description": "moved"},
        when=101,
    ),
    make_detail_response(
        2,
        2,
        FULL_RECORD | {"id": None, "description": "<p> </p>"},
        when=SECONDS_PER_DAY,
    ),
    make_detail_response(
        3,
        1,
        FULL_RECORD | {"genres": None, "parent_platforms": []},
        when=2 * SECONDS_PER_DAY,
    ),
    make_detail_response(3, 13, "<html>busy</html>"),
    make_detail_response(3, 2, {"id": 2, "description": "<b>Two</b>&nbsp;!"}, when=5),
    make_detail_response(6, 1, {"id": 1}, status=203),
    make_detail_response(6, 2, ""),
    make_detail_response(7, 1, None),
    make_detail_response(8, 18, "null"),
    *(
        make_detail_response(5, game_id, {"id": game_id + 1})
        for game_id in range(30, 41)
    ),
    *(
        make_detail_response(5, request_id, {"id": returned_id})
        for request_id, returned_id in [(50, 51), (51, 52), (52, 50), (53, 50)]
    ),
    make_detail_response(5, 54, {"id": 55}),
    make_detail_response(6, 54, {"id": "56"}, when=9),
    *(
        make_detail_response(5, 60 + n % 3, None, status=500, when=2000 + 10 * n)
        for n in range(5)
    ),
    _duplicate_failure,
    _duplicate_failure,
    *(
        make_detail_response(5, 60, None, status=429, when=2050.000001 + n)
        for n in range(4)
    ),
    *(make_detail_response(6, 60, None, status=None, when=3000) for _ in range(5)),
]

FILES = [
    make_snapshot_file(
        1, [FULL_RECORD | {"id": 200, "description": "<i>x</i>", "more": 1}, {}], 5
    ),
    make_snapshot_file(
        2, [{"id": 200.0, "name": "same time, later file"}, {"id": "201"}], 5
    ),
    make_snapshot_file(
        3,
        [{"id": None, "name": "earliest"}, {"id": 1, "name": "stored"}],
        -SECONDS_PER_DAY,
    ),
    make_snapshot_file(
        4, [{"id": 300, "rating": "4,5", "metacritic": 92.5, "playtime": 2**63}], 6
    ),
    make_snapshot_file(
        5, '[{"id": 3.01e2, "rating": "45e-1", "metacritic": "", "playtime": true}]', 7
    ),
    make_snapshot_file(6, " [ ]\n"),
    make_snapshot_file(7, None),
    make_snapshot_file(8, ""),
    make_snapshot_file(9, '[{"id": 400}, {"id": 4'),
    make_snapshot_file(10, '[{"id": 400}] [{"id": 401}]'),
    make_snapshot_file(11, '[{"id": 400}], null]'),
    make_snapshot_file(12, {"id": 400}, 3 * SECONDS_PER_DAY),
    make_snapshot_file(13, "null"),
    make_snapshot_file(14, [{"id": 400}, None]),
    make_snapshot_file(15, [{"id": 400}, '{"id": 401}']),
    make_snapshot_file(16, [[{"id": 400}]]),
    make_snapshot_file(17, [{"id": 400}, {"id": 7.5}]),
    make_snapshot_file(18, [{"id": "g-7"}, {"id": ""}]),
    make_snapshot_file(19, [{"id": 2**63}]),
]

RECORDS = [
    make_record(1, 0, 1, name="Stored already", rating=NAN, slug="one"),
    make_record(1, 2, None, name="Takes 120"),
    make_record(1, 3, 120, name="Shut out", slug="b"),
    make_record(1, 4, 120, name="Shut out too", slug="c"),
    make_record(1, 9, 500, name=None, released="TBA", slug="c", genres=[], rating=4.25),
    make_record(
        2, 0, 500, name="Repeat", released="-5", slug="d", genres=[{"name": "Late"}]
    ),
    make_record(2, 1, None, released=""),
    make_record(2, 2, None, released=""),
    make_record(3, 0, 502, when=SECONDS_PER_DAY, slug=""),
    make_record(3, 1, -(2**63), when=SECONDS_PER_DAY, slug="", description="<p> </p>"),
    make_record(
        3,
        2,
        2,
        when=SECONDS_PER_DAY,
        slug="a",
        rating=0.0,
        released="2020-02-29",
        name="Dragon Guild",
    ),
    make_record(
        4,
        0,
        90,
        when=-SECONDS_PER_DAY,
        genres=[{"name": ""}, {"name": "Dice, Tokens"}, {"name": "É"}],
    ),
    make_record(
        4,
        1,
        91,
        when=-SECONDS_PER_DAY,
        parent_platforms=FULL_RECORD["parent_platforms"],
    ),
    make_record(
        4,
        2,
        92,
        when=-SECONDS_PER_DAY,
        genres=[None, {"name": "z"}, {"name": "\N{GAME DIE}"}] * 2,
    ),
    make_record(
        4,
        3,
        93,
        when=2 * SECONDS_PER_DAY,
        description='<a title="x>y">z</a>&lt;b&gt; 1 < 2\x1f&#x41;',
    ),
    *(
        make_record(5, pos, 70 + pos, when=5, name=name)
        for pos, name in enumerate(EDGE_CASE_NAMES)
    ),
]

_MANY_GENRES = ", ".join(f"G{number}" for number in range(10))
GAMES = [
    make_game(
        1, slug="one", name="Stored already", rating=NAN, platforms="", genres=""
    ),
    make_game(
        2,
        slug="a",
        name="Dragon Guild",
        datereleased="2020-02-29",
        rating=-0.0,
        description="",
    ),
    make_game(
        3, slug="a", datereleased="2019-02-29", description="No description available"
    ),
    make_game(
        4,
        slug="b",
        datereleased="0000-01-01",
        yearreleased="0000",
        platforms="PC",
        rating=0.0,
    ),
    make_game(
        5,
        slug="",
        datereleased="0001-01-01",
        yearreleased="0001",
        platforms="pc, PC, PC , ",
    ),
    make_game(
        6,
        slug="",
        datereleased="2019-1-01",
        description="Failed to retrieve description",
    ),
    make_game(
        7,
        datereleased="2019-01-01\n",
        yearreleased="2019\n",
        rating=5.5,
        metacritic=101,
    ),
    make_game(
        8, name="DRAGONdragon", description="guilds", platforms="PC, PLAYSTATION Mini"
    ),
    make_game(
        9,
        description="dragon gu\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}ld",
        playtime=-1,
    ),
    make_game(
        11,
        platforms="PLAYSTAT\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}ON, Play Station",
    ),
    make_game(
        12,
        platforms=f"../up, a=b, __HIVE_DEFAULT_PARTITION__, {'x' * 300}",
        metacritic=-1,
    ),
    make_game(
        20,
        genres="A, B, A",
        platforms="PC",
        yearreleased="2018",
        rating=4.0,
        metacritic=80,
    ),
    make_game(
        21,
        genres="B, A",
        platforms="PC, Web",
        yearreleased="2019",
        rating=4.0,
        metacritic=0,
    ),
    make_game(
        22, genres="A", platforms="PC", yearreleased="2019", rating=5.0, metacritic=100
    ),
    make_game(
        23, genres=", a, B", platforms="Web", yearreleased="2021", playtime=2**63 - 1
    ),
    make_game(
        24,
        genres=f"A, {_MANY_GENRES}",
        yearreleased="2020",
        rating=3.0,
        playtime=2**63 - 2,
    ),
    make_game(25, genres=_MANY_GENRES, platforms="PC", rating=1.0, playtime=3),
    make_game(
        26,
        genres="G1",
        platforms="PC",
        rating=4.0,
        playtime=0,
        description="x " * 20_000,
    ),
    *(
        make_game(100 + n, name=name, description=name)
        for n, name in enumerate(EDGE_CASE_NAMES)
    ),
]

TABLES = {
    "harvest_runs": RUNS,
    "page_responses": PAGES,
    "detail_responses": DETAILS,
    "snapshot_files": FILES,
    "snapshot_records": RECORDS,
    "games": GAMES,
}
