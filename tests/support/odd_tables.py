"""Small randomized input tables covering the edge cases that the data contracts allow.

All data is synthetic, including the malformed JSON. Values are drawn from small pools, so name
collisions, nested locations and timestamp ties are frequent.
"""

import json
from itertools import product
from random import Random

from tests.support.landing import (
    timestamp_at,
    delta_key,
    iceberg_key,
    make_page,
    make_scope,
    topic,
)

MODES = (
    ["tables_and_tags"] * 4
    + ["tables"] * 2
    + ["tags"] * 3
    + ["inventory", "storage", "paused"]
)
SAFE_NAMES = [
    "a",
    "A",
    "b",
    "b-1",
    "B-1",
    "b_1",
    "c",
    "Z",
    "e9",
    "ab",
    "AB",
    "Ab",
    "long" * 80,
]
UNSAFE_NAMES = ["", "x.y", "a\n", "é", "a b", "a:b", "`", "\u212a"]
PREVIOUS_NAMES = ["former", "Former"]
FOLDERS = [
    *("warehouse/s10/a", "warehouse/s10/a/old", "warehouse/s10/ab", "warehouse/s10/b"),
    *(
        "warehouse/s10/c",
        "warehouse/s10/x.y",
        "warehouse/solo",
        "warehouse/s10/",
        "warehouse",
    ),
    *("other/it's\\here", "other/line\nbreak", "other/😀", "other/\uff5e"),
]
TAG_KEYS = [
    *(
        "PII",
        "PII",
        "pii",
        "Sensitive",
        "a.b",
        "a_b",
        "a b",
        "_a-b_",
        "a_.b",
        "team",
        "it's",
    ),
    *("a\u00a0b", "a\x1fb", "a\u200bb", "---", "é", "a@b", "Z9"),
]
TAG_VALUES = [
    *(
        "true",
        "",
        "x",
        "X",
        'it\'s \\ "q"',
        "line\nbreak\t😀",
        True,
        False,
        None,
        0,
        -7,
        1.0,
    ),
    *(
        72.5,
        2.5e7,
        1e-4,
        2e23,
        10**18,
        [1, "a", None],
        {"b": [1.0], "a": {"é": True}},
        {},
    ),
]
PHASES = ["RUNNING"] * 5 + ["SUSPENDED", "FAILED", "running", None]
FORMATS = [["DELTA"]] * 6 + [
    *(None, [], ["delta"], ["ICEBERG"], ["ICEBERG", "DELTA"], ["iceberg", "delta"]),
    *([None], [None, "DELTA"], [" DELTA"]),
]


class EdgeCaseTables:
    """Row generator for all input tables, deterministic for a given seed."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._scopes = [
            (
                f"c{n}",
                f"s{n}",
                self._pick("e", None),
                mode,
                "s3://b" if mode == "storage" else None,
            )
            for n, mode in enumerate(MODES)
        ]
        self._scopes += [make_scope("bad1", "s.1"), make_scope("bad2", "s 2", "tags")]
        self._clusters = [row[0] for row in self._scopes] + ["unknown"]
        self._schemas = [row[1] for row in self._scopes] + ["default"]
        self._scopes += [
            make_scope("silent", "quiet"),
            make_scope("no-bucket", "loose", "storage"),
        ]

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "sync_scopes": self._scopes,
            "topic_pages": self._with_copies(self._pages(self._listing_body)),
            "tag_pages": self._with_copies(self._pages(self._fetch_body)),
            "source_tables": self._with_copies(self._source_tables()),
            "catalog_tables": self._catalog_tables(),
            "catalog_tags": self._catalog_tags(),
            "tag_manifests": self._manifests(),
            "tag_outcomes": self._with_copies(self._outcomes()),
            "storage_objects": self._with_copies(self._objects()),
            "metadata_files": self._with_copies(self._metadata_files()),
            "storage_events": self._with_copies(self._events()),
            "phase_readings": self._with_copies(self._readings()),
            "commit_reports": self._with_copies(
                [(*row[:3], row[4]) for row in self._readings()]
            ),
        }

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self._random.randint(0, max_count))]

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + [row for row in rows if self._chance(0.15)]
        return self._random.sample(rows, len(rows))

    def _time(self):
        return timestamp_at(
            self._pick(0, 1430)
            + 5 * self._random.randint(0, 8)
            + self._pick(0, 0, 0, 0.001)
        )

    def _name(self) -> str:
        return (
            self._pick(*SAFE_NAMES) if self._chance(0.85) else self._pick(*UNSAFE_NAMES)
        )

    def _location(self) -> str | None:
        if self._chance(0.1):
            return self._pick(
                None, "", "hdfs://b/x", "S3://b/x", "s3://", "s3a://b/other", "prose"
            )
        if self._chance(0.4):
            return f"gs://chain/{self._random.randint(0, 300)}"
        return f"s3://b/{self._pick(*FOLDERS)}{self._pick('', '', '', '/', '//')}"

    def _columns(self) -> list | None:
        id_col = {"name": "id", "type": "long", "nullable": False}
        random_col = {
            "name": self._pick("note", "note", "a b", None),
            "type": self._pick("string", "STRING", "decimal(12,2)", None),
            "nullable": self._pick(True, None),
        }
        return self._pick(
            None,
            [],
            [id_col],
            [id_col],
            [id_col, random_col],
            [random_col, id_col],
            [None],
        )

    def _damaged(self, text: str, probability: float) -> str | None:
        if not self._chance(probability):
            return text
        return self._pick(
            None, "", "<html>", "[]", "null", text[: len(text) // 2], text + "}"
        )

    def _pages(self, make_body) -> list[tuple]:
        pages = []
        for cluster in self._clusters:
            for snapshot in self._random.sample(range(12), 5):
                page_count = self._pick(1, 1, 1, 2, 3)
                for page_no in range(page_count):
                    body = self._damaged(
                        json.dumps(make_body(cluster, page_no < page_count - 1)), 0.05
                    )
                    status = (
                        self._pick(401, 403, 500, None) if self._chance(0.04) else 200
                    )
                    if not self._chance(0.05):
                        pages.append(
                            make_page(
                                body, cluster, snapshot, page_no, status == 200, status
                            )
                        )
        return pages

    def _listing_body(self, cluster: str, has_more: bool) -> dict:
        def make_entry():
            if self._chance(0.05):
                return self._pick(
                    None, {}, {"spec": None}, {"spec": {"storage": {}}, "more": 1}
                )
            return topic(
                self._name(),
                self._location(),
                self._pick(*PHASES),
                self._pick(*FORMATS),
            )

        last_page_metadata = self._pick(None, {}, {"next": None}, {"next": ""})
        renamed_topic = topic("renamed", f"gs://renamed/{cluster.removeprefix('c')}")
        entries = (
            None if self._chance(0.05) else [*self._some(make_entry, 25), renamed_topic]
        )
        return {
            "data": entries,
            "metadata": {"next": "?page"} if has_more else last_page_metadata,
        }

    def _fetch_body(self, cluster: str, has_more: bool) -> dict:
        def pick_key():
            return self._pick(*TAG_KEYS, None, "")

        def make_attribute():
            return (
                {"name": pick_key(), "value": self._pick(*TAG_VALUES)}
                if self._chance(0.95)
                else None
            )

        def make_entry():
            name = f"{self._pick('svc', '')}:{cluster}:{self._name()}"
            if self._chance(0.15):
                name = self._pick(None, f"svc:{cluster}", "a", f"svc:c0:{self._name()}")
            labels = self._some(pick_key, 3) or self._pick(None, [])
            attributes = self._some(make_attribute, 4) or self._pick(None, [])
            return {
                "qualifiedName": name,
                "tags": labels,
                "business_metadata": attributes,
            }

        entries = self._some(make_entry, 20)
        if has_more:
            entries += [None] * (500 - len(entries))
        errors = [{"message": "busy"}] if self._chance(0.03) else self._pick(None, [])
        return {"data": {"kafka_topic": entries}, "errors": errors}

    def _table_names(self, fraction: float) -> list[tuple[str, str]]:
        names = SAFE_NAMES + UNSAFE_NAMES + PREVIOUS_NAMES
        return [
            (s, name) for s in self._schemas for name in names if self._chance(fraction)
        ]

    def _source_tables(self) -> list[tuple]:
        return [
            (
                entry_id,
                self._pick("s9", "s9", "s9", "s0", "s.1", None),
                self._name() if self._chance(0.95) else None,
                self._location(),
                self._pick("DELTA", "DELTA", "delta", "ICEBERG", None),
                self._columns(),
            )
            for entry_id in range(120)
        ]

    def _catalog_tables(self) -> list[tuple]:
        return [
            (
                *key,
                self._pick(*["EXTERNAL"] * 6, "MANAGED", "VIEW"),
                self._pick("DELTA", "ICEBERG", None),
                (
                    f"gs://renamed/{key[0][1:]}"
                    if key[1] in PREVIOUS_NAMES
                    else self._location()
                ),
                self._columns(),
                self._time(),
                self._pick(self._time(), None),
            )
            for key in self._table_names(0.6)
        ]

    def _catalog_tags(self) -> list[tuple]:
        return [
            (*table, key, self._pick("true", "true", "True", "x", "", None))
            for table in self._table_names(0.7)
            for key in sorted(set(self._some(lambda: self._pick(*TAG_KEYS), 7)))
        ]

    def _manifests(self) -> list[tuple]:
        def pick_keys() -> list:
            return self._some(lambda: self._pick(*TAG_KEYS, "", " PII"), 8)

        missing_values = (None, "Table t does not have property: owned")
        rows = [
            (
                *table,
                "property",
                (
                    ",".join(pick_keys())
                    if self._chance(0.9)
                    else self._pick(*missing_values)
                ),
            )
            for table in self._table_names(0.6) + self._table_names(0.1)
        ]
        for schema in self._schemas * 2:
            names = self._some(self._name, 12)
            text = json.dumps(
                {
                    name: self._pick(pick_keys(), [*pick_keys(), None], None)
                    for name in names
                }
            )
            rows.append(
                (schema, self._pick(None, "ignored"), "file", self._damaged(text, 0.2))
            )
        rows += [("s0", None, "property", "PII"), ("s0", "a", "unknown", "PII")]
        return list(dict.fromkeys(rows))

    def _outcomes(self) -> list[tuple]:
        flags = (False, False, True, None)
        return [
            (
                *table,
                attempt,
                self._pick(*flags),
                self._pick(*flags),
                self._pick("denied", None),
            )
            for table in self._table_names(0.5)
            for attempt in (0, 1, 2, 3, 4, 2**31 - 1)
            if self._chance(0.8)
        ]

    def _object_keys(self, folder: str) -> list[str]:
        commit_keys = [delta_key(folder, version) for version in (0, 1, 2)]
        commit_keys += [iceberg_key(folder, version) for version in (1, 2, "02", 9, 10)]
        near_miss_keys = [
            *(
                delta_key(folder, 10**19),
                iceberg_key(folder, 2**63),
                iceberg_key(folder, ""),
            ),
            *(
                f"{folder}/_delta_log/1.json",
                delta_key(folder, 3) + "\n",
                f"{folder}/d/0.parquet",
            ),
            *(delta_key("", 0), delta_key("", 0)[1:], folder),
        ]
        return commit_keys * 3 + near_miss_keys

    def _distinct_objects(self, fraction: float) -> list[tuple[str, str]]:
        keys = sorted({key for folder in FOLDERS for key in self._object_keys(folder)})
        return [
            pair
            for pair in product(("s3://b", "gs://g"), keys)
            if self._chance(fraction)
        ]

    def _objects(self) -> list[tuple]:
        objects = self._distinct_objects(0.4)
        return [(*key, self._random.randint(0, 99), self._time()) for key in objects]

    def _metadata_files(self) -> list[tuple]:
        def make_field() -> dict:
            nested_type = {"type": "list", "element-id": 9, "element": "string"}
            return {
                "id": self._pick(1, 2, 3, None),
                "name": self._pick("id", "note") if self._chance(0.97) else None,
                "type": (
                    self._pick("long", "long", nested_type)
                    if self._chance(0.97)
                    else None
                ),
                "required": self._pick(True, False, None),
            }

        def make_metadata_json() -> str | None:
            ids = self._pick([0, 1], [1, 0], [0, 0, 1], [1], [None, 0, 1])
            schemas = [
                {"schema-id": schema_id, "fields": self._some(make_field, 3)}
                for schema_id in ids
            ]
            metadata = {"current-schema-id": self._pick(0, 1, None), "schemas": schemas}
            return self._damaged(json.dumps(metadata), 0.1)

        return [(*key, make_metadata_json()) for key in self._distinct_objects(0.9)]

    def _events(self) -> list[tuple]:
        return [
            (
                event_id,
                self._pick("s3://b", "s3://b", "s3://b", "gs://g", "no-scheme"),
                self._pick(None, *self._object_keys(self._pick(*FOLDERS))),
                self._pick("created", "created", "created", "removed", "test"),
                self._pick(event_id, None),
                self._time(),
                self._time(),
            )
            for event_id in range(900)
        ]

    def _readings(self) -> list[tuple]:
        def make_reading(reading_id: int) -> tuple:
            is_hot_key = self._chance(0.33)
            cluster = "c0" if is_hot_key else self._pick(*self._clusters[:6])
            name = "a" if is_hot_key else self._pick(*SAFE_NAMES, None)
            return (
                reading_id,
                cluster,
                name,
                self._pick(*PHASES),
                self._time(),
                self._time(),
            )

        return [make_reading(reading_id) for reading_id in range(1200)]
