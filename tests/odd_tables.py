"""Generate random input tables with many ties, duplicates and invalid values. Malformed strings are synthetic test data."""

import json
from datetime import UTC, datetime
from random import Random

from scenebook.states import STATES, STATUSES
from tests import builders as make

TILES = ["T18TYN"] * 4 + ["T01CAA", "T02XBB", "T02XBC"]
DAYS = [10] * 6 + [11, 12, 13, 14, 15, 16]
INVALID_GRANULE_IDS = [
    None,
    "",
    "SCN.S30.T1.2023366T000000.v2.0",
    "SCN.S30.T1.2024010T240000.v2.0",
    make.granule() + ".tmp",
]
EDGE_CASE_GRANULE_IDS = [
    "...2024366T235959..",
    "scn.s30.é/😀.2024010T000000.v2.0\n",
    make.granule(platform="L30"),
]
EDGE_CASE_SOURCE_IDS = [None, "", "a b/c", "～", "😀"]
STATUS_REASONS = [
    None,
    "",
    make.HOST_LOST_REASON,
    "host EC2 gone",
    " Disk  FULL at\t12 kB\r\nat line 3",
    "\nlate",
    "ÉCHEC x1y ٣",
]
JOB_INFOS = [
    None,
    "{}",
    "[1]",
    '{"jobId": ',
    '{"jobId": 5, "statusReason": 7, "container": {"exitCode": "1"}, "attempts": {}, "retryStrategy": []}',
    '{"jobId": "j1", "statusReason": "Host EC2", "container": {"exitCode": null}, "attempts": [1, null]}',
    '{"jobId": "j2", "container": {"exitCode": 1.0}, "retryStrategy": {"attempts": 3}}',
    '{"jobId": "j3", "container": {"exitCode": 0}} ',
]
REPORT_IDS = [
    "2025-01-17-01-00",
    "2025-01-18-01-00",
    "2025-01-19-01-30",
    "2025-01-32-01-00",
    "2025-02-01-01-00",
    "1 a/b%",
    "",
]


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def mostly(self, default, *edge_cases):
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.12 else default
        )

    def minute(self) -> float:
        """Sample a minute offset from a small set of values, many on an hour, day or threshold boundary."""
        day = self.random.choice([-3, -2, -1, 0, 0, 0, 0, 0, 1, 8, 11, 12])
        return (
            day * 1440
            + self.random.choice([0, 0, 10, 20, 30, 60, 61, 180, 190])
            + self.mostly(0, 0.001, -0.001)
        )

    def pair(self) -> tuple[str | None, str | None]:
        tile = self.random.choice(TILES)
        day = self.random.choice(DAYS)
        granule_id = self.mostly(
            make.granule(tile, day), *INVALID_GRANULE_IDS, *EDGE_CASE_GRANULE_IDS
        )
        return granule_id, self.mostly(make.source(tile, day), *EDGE_CASE_SOURCE_IDS)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def landing_messages(self) -> list[dict]:
        def build_record():
            name = make.source(self.random.choice(TILES), self.random.choice(DAYS))
            edge_case_keys = [
                name,
                f"a.b/.{name}",
                f"{name}.tar.gz",
                f"{name}/",
                name.replace("202401", "202413"),
                "x.txt",
            ]
            malformed_records = [
                None,
                {},
                {"s3": {"bucket": {"name": 1}, "object": {"key": name, "size": "5"}}},
                {"s3": []},
            ]
            return self.mostly(f"inbox/{name}.zip", *edge_case_keys, *malformed_records)

        malformed_bodies = [
            None,
            "",
            "[]",
            '{"Message": {}}',
            '{"Message": "{}"}',
            '{"Message": "{\\"Records\\": null}"}',
        ]
        bodies = [
            self.mostly(
                make.s3_notification_body(
                    *(build_record() for _ in range(self.random.randrange(4)))
                ),
                *malformed_bodies,
            )
            for _ in range(120)
        ]
        return [
            make.receipt_row(
                receipt_id,
                bodies[message_index],
                self.minute(),
                message_id=f"m{message_index}",
                sent_at=make.at(self.minute()),
                delivery_id=self.random.randrange(30),
                delivery_pos=self.random.randrange(3),
            )
            for receipt_id, message_index in enumerate(
                self.random.choices(range(120), k=200)
            )
        ]

    def aux_objects(self) -> list[dict]:
        invalid_keys = [
            "2023/VJ104ANC.A2024012",
            "2024/vj104anc.A2024013",
            "2023/VNP04ANC.A2023366",
            "2024/",
        ]
        return [
            make.aux_file_row(10, 30),
            make.aux_file_row(10, 5, "VNP04ANC"),
            make.aux_file_row(11),
            make.aux_file_row(15, 5000, "VNP04ANC"),
            make.aux_file_row(366),
            *(
                {"key": f"lasrc_aux/LADS/{key}", "last_modified": make.T0}
                for key in invalid_keys
            ),
        ]

    def queue_jobs(self) -> list[dict]:
        ignored_jobs = (
            make.batch_job_rows(3, "running")
            + make.batch_job_rows(2, None, "other")
            + make.batch_job_rows(2, queue=None)
        )
        return make.batch_job_rows(9970) + ignored_jobs

    def job_events(self) -> list[dict]:
        def build_attempt():
            host = self.mostly(f"node-{self.random.randrange(300)}", None, "j1")
            exit_code = self.random.choice([None, None, 0, 1])
            reason = self.mostly(make.HOST_LOST_REASON, None)
            return self.mostly(
                make.job_attempt(
                    host,
                    exit_code,
                    reason,
                    self.mostly(self.minute(), None),
                    self.minute(),
                ),
                None,
            )

        def build_event(index: int) -> dict:
            env_vars = make.environment(
                *self.pair(),
                self.mostly(self.random.randrange(4), " 1", "-1", "007", "1" * 10),
            )
            null_attempt = {"name": "ATTEMPT", "value": None}
            row = make.event(
                f"e{index}",
                self.random.choice([None, None, 0, 1]),
                self.minute() // 1,
                self.mostly(
                    env_vars,
                    [],
                    env_vars[1:],
                    [*env_vars, null_attempt],
                    [None, null_attempt, *env_vars],
                ),
                jobId=self.mostly(
                    f"j{self.random.randrange(400)}", None, "j1", "j1", "😀", "～"
                ),
                jobQueue=self.mostly("scene-main", None, "other"),
                status=self.random.choice(
                    [*STATUSES, "failed", None, *["FAILED"] * 12]
                ),
                statusReason=self.random.choice(
                    [make.HOST_LOST_REASON] * 8 + STATUS_REASONS
                ),
                attempts=self.mostly(
                    [build_attempt() for _ in range(self.random.randrange(4))], None
                ),
                retryStrategy=self.mostly({"attempts": 2}, None, {"attempts": None}),
                **{
                    name: make.epoch_millis(self.mostly(self.minute(), None, -20_000))
                    for name in ("createdAt", "startedAt", "stoppedAt")
                },
            )
            return self.mostly(
                row, row, row | {"detail": None}, row | {"source": "other"}
            )

        return self.with_repeats([build_event(index) for index in range(900)])

    def queue_messages(self) -> list[dict]:
        def build_message(index: int) -> dict:
            granule_id, source_id = self.pair()
            body = {
                "granule_id": granule_id,
                "source_granule_id": source_id,
                "attempt": self.random.randrange(4),
            }
            overrides = [
                {"attempt": value}
                for value in (None, "1", 1.5, True, -7, 10**9, 10**9 - 1)
            ]
            overrides += [
                {"debug_bucket": value} for value in (None, "", "sandbox", 3)
            ] + [{"Attempt": 1}]
            edge_case_bodies = [
                None,
                "",
                "[]",
                "null",
                json.dumps(body) + "x",
                {"granule_id": "g"},
                *(body | override for override in overrides),
            ]
            return make.queue_message(
                f"r{index}",
                self.random.choice([body] * 50 + edge_case_bodies),
                self.minute(),
            )

        return self.with_repeats([build_message(index) for index in range(300)])

    def ledger_puts(self) -> list[dict]:
        def build_put(put_id: int) -> dict:
            granule_id, source_id = self.pair()
            if self.random.random() < 0.25:
                granule_id = make.granule(
                    f"T{self.random.randrange(8)}",
                    self.random.choice([*range(9, 17), 366]),
                )
            return make.put(
                put_id,
                self.mostly(self.random.choice(STATES), None, "success", *STATES),
                self.mostly(self.random.randrange(4), None, -1, 2**31 - 1),
                put_at=self.mostly(
                    make.at(self.minute()), datetime(2025, 1, 5, tzinfo=UTC)
                ),
                granule_id=granule_id,
                source_granule_id=source_id,
                job_info=self.random.choice(JOB_INFOS),
            )

        return [
            build_put(put_id) for put_id in self.random.sample(range(-300, 500), 800)
        ]

    def ledger_objects(self) -> list[dict]:
        def build_object() -> dict:
            job_info = json.loads(
                self.random.choice(["null", "{}", "[1]", '"text"', *JOB_INFOS[4:]])
            )
            overrides = self.mostly(
                {},
                {"state": "FAILURE_RETRYABLE"},
                {"state": "success"},
                {"granule_id": "other"},
            )
            state = self.random.choice(STATES)
            tile = self.random.choice(TILES)
            row = make.stored(
                state,
                self.random.randrange(12),
                tile,
                self.minute(),
                job_info=job_info,
                **overrides,
            )
            key, body = row["key"], row["body"]
            replacements = [
                ("attempt=", "attempt=0"),
                ("S30/", "L30/"),
                ("01-10", "02-30"),
                ("state=", "outcome="),
                ("logs", "Logs"),
            ]
            edge_case_keys = [
                key + "\n",
                key.replace("attempt=", "attempt=9999999999"),
                *(key.replace(*pair) for pair in replacements),
            ]
            edge_case_bodies = [
                None,
                body[:-1],
                body.replace('"attempt": ', '"attempt": 1'),
                body.replace('"attempt"', '"Attempt"'),
            ]
            return row | {
                "key": self.mostly(key, *edge_case_keys),
                "body": self.mostly(body, *edge_case_bodies),
            }

        return list(
            {row["key"]: row for row in (build_object() for _ in range(250))}.values()
        )

    def tables(self) -> dict[str, list[dict]]:
        objects = self.ledger_objects()
        inventory = [
            make.listed(
                self.random.choice(REPORT_IDS),
                row["key"],
                is_latest=self.mostly(True, False, None),
                is_delete_marker=self.mostly(False, True, None),
                last_modified_date=self.mostly(row["last_modified"], None, make.T0),
            )
            for row in self.random.choices(
                [*objects, {"key": "gone/source_granule_id=x", "last_modified": None}],
                k=900,
            )
        ]
        requests = [
            {
                "request_id": request_id,
                "granule_id": granule_id,
                "source_granule_id": source_id,
                "attempt": attempt,
            }
            for request_id in range(300)
            for (granule_id, source_id), attempt in [
                (self.pair(), self.random.choice([None, *[0] * 6, *range(13)]))
            ]
        ]
        return {
            "landing_messages": self.landing_messages(),
            "aux_objects": self.aux_objects(),
            "queue_jobs": self.queue_jobs(),
            "job_events": self.job_events(),
            "retry_messages": self.queue_messages(),
            "dead_letters": self.queue_messages(),
            "ledger_puts": self.ledger_puts(),
            "ledger_objects": objects,
            "ledger_inventory": inventory,
            "lookup_requests": requests,
        }
