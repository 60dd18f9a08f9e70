"""Test data for a small tenant in which about a third of the values are edge cases.

All data is synthetic, including the addresses, malformed lines and corrupt files.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import parquet_bytes, time
from tests.plain import type_first

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us", "UTC")
COLUMNS = {
    "activity_lines": dict(
        path=TEXT, line_no=LONG, site_luid=TEXT, delivered_at=TIME, line=TEXT
    ),
    "source_listing": dict(
        path=TEXT, site_luid=TEXT, dataset=TEXT, size_bytes=LONG, delivered_at=TIME
    ),
    "stored_files": dict(path=TEXT, size_bytes=LONG, modified_at=TIME),
    "snapshot_files": dict(
        path=TEXT, delivered_at=TIME, declared_bytes=LONG, content=pa.binary()
    ),
    "reference_pages": dict(path=TEXT, body=TEXT),
    "folder_files": dict(path=TEXT, delivered_at=TIME, content=pa.binary()),
    "field_mappings": dict(
        mapping_name=TEXT,
        event_type=TEXT,
        field_name=TEXT,
        field_type=TEXT,
        field_no=pa.int32(),
        source_spec=TEXT,
    ),
    "snap_users": dict(
        path=TEXT,
        id=LONG,
        luid=TEXT,
        name=TEXT,
        email=TEXT,
        site_role=TEXT,
        last_login_at=TIME,
    ),
    "snap_workbooks": dict(
        path=TEXT,
        id=LONG,
        luid=TEXT,
        name=TEXT,
        project_id=LONG,
        owner_id=LONG,
        size_bytes=LONG,
    )
    | dict(
        revision=pa.int32(),
        updated_at=TIME,
        created_on=pa.date32(),
        quota_share=pa.decimal128(5, 4),
    )
    | dict(load_score=pa.float32(), tags=pa.list_(TEXT))
    | dict(
        extract_info=pa.struct({"row_count": LONG, "encrypted": pa.bool_()}),
        description=TEXT,
    ),
    "snap_projects": dict(
        path=TEXT, id=LONG, luid=TEXT, name=TEXT, parent_project_id=LONG, owner_id=LONG
    ),
    "snap_group_users": dict(path=TEXT, group_id=LONG, user_id=LONG),
    "snap_permissions": dict(
        path=TEXT,
        id=LONG,
        workbook_id=LONG,
        project_id=LONG,
        user_id=LONG,
        group_id=LONG,
    )
    | dict(capability=TEXT, permission=TEXT),
}

SITES = [f"{digit * 8}-0000-4000-a000-{digit * 12}" for digit in "abcd"]
USERS = ["u1", "u1", "u1", "u2", "u3", "U3", "u4", "", None, 7]
ROLES = [
    "Creator",
    "SiteAdministratorExplorer",
    "viewer",
    "Viewer",
    "Unlicensed",
    "",
    None,
]
DAYS = [
    "2026-09-22",
    "2026-09-27",
    "2026-09-30",
    "2026-10-02",
    "2026-10-05",
    "2026-10-06",
]
HOURS = [
    "2026-09-25T06",
    "2026-09-30T12",
    "2026-10-06T20",
    "2026-10-06T21",
    "2026-10-06T23",
]
TEXTS = [
    "plain",
    " padded ",
    'say "hi", \\ twice',
    "two\nlines\r\nhere",
    "日本語 😀",
    "",
    None,
    12,
    True,
]
NUMBERS = [
    5,
    120,
    120,
    0,
    3.75,
    -3.75,
    "12",
    " +7\t",
    "3.5",
    "1e3",
    "x",
    "",
    "٣",
    True,
    None,
    2**63,
    [1],
]
FLAGS = [True, False, "TRUE", "no", " yes", "y", "0", 2, 0.0, None]
EDGE_CASE_TIMES = [
    "",
    " ",
    "soon",
    "2026-02-30T00:00:00Z",
    "2026-09-25T24:00:00Z",
    "2026",
    1790985600,
    None,
    "2026-09-23",
]
EDGE_CASE_LINES = [
    "",
    " \r",
    '{"eventTime": "2026-',
    "plain",
    "[{}]",
    "null",
    '"a"',
    "{} {}",
    "{'a': 1}",
    '{"a": NaN}',
    "{}",
]
STATES = [
    "Queued",
    "JobStarted",
    "started",
    "Promoted",
    "Success",
    "JobSucceeded",
    "FAILED",
    "Cancelled",
    "?",
    None,
]
JOB_KINDS = ["RefreshExtracts", "ExtractServiceFullRefreshExtractTask", "RunFlow", None]
LOG_TYPES = """
    Login Login Logout View View Download view_http_request view_http_request background_job background_job
    bridge_job content_change permission_change tenant_login tenant_role_change LOGIN
""".split()


def write_tables(folder, tables):
    """Write all landing tables to Parquet from lists of dicts. Omitted tables are empty; omitted fields are null."""
    for name, columns in COLUMNS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed=1):
    tenant = _TenantGenerator(seed)
    for generate in (
        tenant.logs,
        tenant.snapshots,
        tenant.pages,
        tenant.drop_folder,
        tenant.mappings,
        tenant.strays,
    ):
        generate()
    return tenant.tables


class _TenantGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.tables = {name: [] for name in COLUMNS}

    def pick(self, *choices):
        return self.random.choice(choices)

    def sometimes(self, probability):
        return self.random.random() < probability

    def add(self, table, *values):
        self.tables[table].append(dict(zip(COLUMNS[table], values)))

    def path(self, site, hour, type_partition, name):
        prefix = f"pod=p01/siteLuid={site}" if site else "tenantId=t"
        time_partition = hour.strftime("y=%Y/m=%m/d=%d/h=%H")
        edge_case_layout = self.pick(
            f"y={hour.year}/m={hour.month}/d={hour.day}/h={hour.hour}/{type_partition}",
            f"{time_partition}/{type_partition}/retry",
            f"{type_partition}/{time_partition}",
            f"backfill/{type_partition}",
            f"y=2026/m=02/d=31/h=00/{type_partition}",
            f"y=2026/m=10/d=06/h=x9/{type_partition}",
            time_partition,
        )
        return f"{prefix}/{edge_case_layout if self.sometimes(0.25) else f'{time_partition}/{type_partition}'}/{name}"

    def offer(self, path, site, dataset, delivered_at):
        """Add a file to the source listing zero to two times, and randomly mark it as already stored."""
        for _ in range(self.pick(0, 1, 1, 1, 1, 1, 2)):
            listed_path = self.pick(
                path, path, path, path.replace("/", "\\"), f"{path}/"
            )
            listed_site = self.pick(*SITES, None) if self.sometimes(0.08) else site
            listed_time = None if self.sometimes(0.05) else delivered_at
            self.add(
                "source_listing",
                listed_path,
                listed_site,
                dataset,
                self.pick(100, 100, 200, None),
                listed_time,
            )
        for stored_path in (path, type_first(path)):
            if stored_path and self.sometimes(0.25):
                self.add(
                    "stored_files", stored_path, self.pick(100, 100, 40), delivered_at
                )

    def logs(self):
        for day in map(time, DAYS):
            for index, event_type in enumerate(LOG_TYPES):
                site = (
                    None
                    if event_type.startswith("tenant") or self.sometimes(0.05)
                    else self.pick(SITES[0], *SITES)
                )
                hour = day + timedelta(hours=self.pick(0, 9, 23))
                name = f"log {day:%d}+{index}%20é" + self.pick(
                    ".txt", ".txt", ".txt", ".txt", ".json", ".json", ""
                )
                path = self.path(site, hour, f"eventType={event_type}", name)
                lines = [
                    self.line(event_type, site, hour)
                    for _ in range(self.pick(1, 6, 12))
                ]
                for line_no, line in enumerate(
                    [*lines, self.pick(*lines) + self.pick("", "\r")], 1
                ):
                    self.add("activity_lines", path, line_no, site, hour, line)
                self.offer(path, site, "activitylog", hour)
        attack_path = f"siteLuid={SITES[0]}/eventType=Login/attack.json"
        for line_no, minute in enumerate([0, 1, 5, 5, 10, 10, 11, 30], 1):
            attempt = {
                "eventTime": f"2026-10-02T08:{minute:02}Z",
                "eventOutcome": "failure",
                "actorUserLuid": "u9",
            }
            line = json.dumps(
                attempt
                | {
                    "uuid": line_no,
                    "ipAddress": self.pick("192.0.2.1", "192.0.2.2", ""),
                }
            )
            self.add(
                "activity_lines", attack_path, line_no, SITES[0], time(DAYS[3]), line
            )

    def moment(self, hour):
        timestamp = hour - timedelta(
            minutes=self.pick(0, 0, 5, 10, 30, 60, 61, 5000),
            microseconds=self.pick(0, 0, 1),
        )
        formatted_times = [
            f"{timestamp:%Y-%m-%dT%H:%M:%S.%f}999Z",
            f" {timestamp:%Y-%m-%d %H:%M:%S} ",
            f"{timestamp - timedelta(hours=5):%Y-%m-%dT%H:%M}-05:00",
        ]
        return (
            self.pick(*EDGE_CASE_TIMES)
            if self.sometimes(0.15)
            else self.pick(*formatted_times)
        )

    def line(self, event_type, site, hour):
        if self.sometimes(0.12):
            return self.pick(*EDGE_CASE_LINES)
        fields = {
            "eventTime": self.moment(hour),
            "eventProcessedTime": self.pick(f"{hour:%Y-%m-%dT%H:%M:%S}Z", " ", None),
            "eventOutcome": self.pick("success", "failure", "Failure"),
            "siteLuid": self.pick(site, site, site, "", SITES[1]),
            "actorUserLuid": self.pick(*USERS),
            "actorUserId": self.pick(*NUMBERS),
            **self.details(event_type, hour),
        }
        if hour >= time("2026-09-30"):
            fields |= {
                "mfaUsed": self.pick(*FLAGS),
                "clientRegion": self.pick("north", None),
                "client.os": "x",
            }
        sampled_fields = {
            key: value for key, value in fields.items() if not self.sometimes(0.08)
        }
        text = json.dumps(sampled_fields, ensure_ascii=self.sometimes(0.5))
        return self.pick(
            text,
            text,
            text,
            f" {text}\r",
            '{"eventOutcome": 1, "duration": "9", ' + text[1:],
        )

    def details(self, event_type, hour):
        text = self.pick(*TEXTS)
        number = self.pick(*NUMBERS)
        if event_type.endswith("_job"):
            job_id = f"job-{hour:%d}-{self.pick(1, 2, 3)}"
            return {
                "jobLuid": self.pick(
                    job_id, job_id, job_id, job_id.upper(), "job-long", ""
                ),
                "jobType": self.pick(*JOB_KINDS),
                "eventState": self.pick(*STATES),
                "args": self.pick(
                    "[Workbook, 1, Sales [EU, null]", "[datasource,2]", "", None
                ),
                "objType": self.pick("WORKBOOK", "Table", None, None),
                "objName": self.pick(text, None),
                "objLuid": self.pick("AB", "aa", None),
                "objSize": self.pick(10**6, 10**8, number),
                "isRunNow": self.pick(*FLAGS),
                "duration": number,
            } | dict.fromkeys(["notes", "poolName", "projectName"], text)
        if event_type == "view_http_request":
            workbook = self.pick("w1", "w1", "w2", "W2", "")
            endpoint = self.pick("render", "", None)
            return {
                "duration": number,
                "workbookLuid": workbook,
                "endpointName": endpoint,
                "requestID": text,
            }
        if event_type.endswith("_change"):
            item = {
                "luid": text,
                "size": number,
                "tags": self.pick([], ["a", None], "a"),
                "project": {"name": text},
            }
            change = {
                "ratio": number,
                "published": self.pick(*FLAGS),
                "previousAt": self.moment(hour),
            }
            grant = {
                "grantee": self.pick({"luid": text}, "someone"),
                "allowed": self.pick(*FLAGS),
            }
            return {
                "item": self.pick(item, item, [item], json.dumps(item), None),
                "change": change,
                "grant": grant,
            }
        names = [
            "userId",
            "user_id",
            "actorId",
            "siteId",
            "resourceId",
            "resource_id",
            "type",
            "eventType",
            "id",
        ]
        return dict.fromkeys(names, text) | dict.fromkeys(
            ["timestamp", "created_at"], self.moment(hour)
        )

    def snapshots(self):
        for site, hours in zip(
            [*SITES, None], [HOURS, HOURS[1:], HOURS[:3], HOURS[:1], HOURS[3:]]
        ):
            for hour in map(time, hours):
                for entity_type in (
                    "users",
                    "workbooks",
                    "projects",
                    "group_users",
                    "permissions",
                ):
                    paths = self.snapshot_paths(site, hour, entity_type)
                    for row_id in [*range(1, 25), 3, 3, None]:
                        if self.sometimes(0.93):
                            self.add(
                                f"snap_{entity_type}",
                                self.pick(*paths),
                                *self.entity(entity_type, row_id, hour),
                            )
                for entity_type in ("datasources", "tasks", "subscriptions"):
                    for path in self.snapshot_paths(site, hour, entity_type):
                        content = self.damaged(
                            self.snapshot_file(entity_type, hour > time("2026-09-30"))
                        )
                        declared_bytes = self.pick(
                            len(content), len(content), len(content), None, 1
                        )
                        self.add("snapshot_files", path, hour, declared_bytes, content)
        self.add(
            "snapshot_files",
            "siteLuid=s/entityType=flows/cut.parquet",
            time(DAYS[0]),
            None,
            b"PAR1",
        )

    def snapshot_paths(self, site, hour, entity_type):
        names = [
            f"{entity_type}-{hour:%d%H}-{part}.parquet"
            for part in range(self.pick(1, 2))
        ]
        paths = [
            self.path(site, hour, f"entityType={entity_type}", name) for name in names
        ]
        for path in paths:
            self.offer(path, site, "snapshots", hour + timedelta(minutes=10))
        return paths

    def entity(self, entity_type, row_id, hour):
        user_id = self.pick(1, 2, 3, 20, 99, None)
        if entity_type == "users":
            email = self.pick("a@example.org", "b@example.org", None)
            return row_id, f"u{row_id}", "Ann", email, self.pick(*ROLES), hour
        if entity_type == "workbooks":
            name = self.pick("Sales", "Sales", "Sales", "sales", None)
            scalars = (
                self.pick(10, 2**40, None),
                self.pick(1, 1, 1, 1, None),
                self.pick(hour, None),
            )
            scalars += self.pick(date(2026, 1, 2), None), self.pick(
                Decimal("0.05"), Decimal(0), None
            )
            score = self.pick(0.1, None)
            nested = self.pick([], ['"q"', None], None), self.pick(
                {"row_count": 3}, {"encrypted": True}, None
            )
            return (
                row_id,
                row_id and f"w{row_id}",
                name,
                row_id and row_id // 2 * 3,
                row_id,
                *scalars,
                score,
                *nested,
            )
        if entity_type == "projects":
            # Covers a deep hierarchy, a cycle with a branch, a self-referencing project and a missing parent.
            parent_id = {1: None, 3: self.pick(1, 2, None), 18: 20, 23: 23, 24: 99}.get(
                row_id, row_id and row_id - 1
            )
            return row_id, f"p{row_id}", self.pick("a/b", "c", None), parent_id, user_id
        if entity_type == "group_users":
            return self.pick(1, 1, 2, None), row_id
        object_ids = self.pick((1, None), (None, 1), (2, 1), (None, None))
        rule = self.pick("read", "read", "Read", None), self.pick(
            "allow", "Allow", "DENY", "maybe", None
        )
        return (
            row_id,
            *object_ids,
            self.pick(user_id, None),
            self.pick(1, 2, 3, None),
            *rule,
        )

    def snapshot_file(self, entity_type, after_schema_change):
        use_new_schema = after_schema_change and self.sometimes(0.7)
        ids = pa.array(self.pick([1, 2, 2, None], [3], [4, 5], []), LONG)

        def repeat(value, data_type=None):
            return pa.repeat(pa.scalar(value, data_type), len(ids))

        if entity_type == "tasks":
            priority = repeat(5, pa.int32() if use_new_schema else pa.int16())
            return parquet_bytes(
                id=ids,
                priority=priority,
                obj_luid=repeat("o"),
                active=repeat(None, pa.bool_()),
            )
        if entity_type == "subscriptions":
            return parquet_bytes(
                id=ids, schedule=repeat("daily" if use_new_schema else 24)
            )
        old_cols = dict(
            revision=repeat(1, pa.int32()), size_mb=repeat(2), db_class=repeat("csv")
        )
        new_cols = dict(
            certified=repeat(True), size_mb=repeat(2.5), revision=repeat(2**40)
        )
        site_col = (
            {"siteLuid": repeat(self.pick("OWN", None), TEXT)}
            if self.sometimes(0.2)
            else {}
        )
        return parquet_bytes(
            id=ids,
            updated_at=repeat(time(DAYS[0]), TIME),
            **(new_cols if use_new_schema else old_cols),
            **site_col,
        )

    def damaged(self, content):
        zeroed_pages = content[:4] + bytes(40) + content[44:]
        corrupt_variants = [
            content[:-9],
            b"",
            b"<html>no</html>",
            b"PAR1" + bytes(20) + b"PAR1",
            zeroed_pages,
        ]
        return self.pick(*corrupt_variants) if self.sometimes(0.2) else content

    def pages(self):
        names = ["central", " team-1 ", "team-3", "team-10"]
        sites = [
            {
                "siteUUID": site,
                "contentUrl": name,
                "name": name,
                "status": status,
                "instance": {"id": 1},
                "extra": 2,
            }
            | {
                f"{seat}Capacity": self.pick(*NUMBERS)
                for seat in ("creator", "explorer", "viewer")
            }
            for site, name, status in zip(
                [*SITES[:3], "no-uuid"],
                names,
                [" ACTIVE ", None, "suspended", "unknown"],
            )
        ]
        sites += [
            sites[0] | {"name": "again"},
            sites[1] | {"suspendedDateTime": "2026"},
            {"siteLuid": "x"},
        ]
        sites += [{}, 5, None]
        for pulled_at in (
            "2026-09-24T06-30-00Z",
            "2026-10-01T06-30-00Z",
            "2026-10-06T06-30-00Z",
        ):
            idle_user = {
                "userId": "idle",
                "siteRoles": [{"siteId": SITES[0], "siteRole": "Viewer"}],
            }
            users = [
                idle_user,
                *(self.user(user_id) for user_id in [*USERS, "u5", "u6"]),
            ]
            for entity, key, items in (
                ("tenant_sites", "sites", sites),
                ("tenant_users", "users", users),
            ):
                json_pages = [
                    json.dumps({key: part})
                    for part in (items[:3], items[3 : self.pick(8, 20)], [], None, "x")
                ]
                for page_no, body in enumerate(
                    [*json_pages, "", '{"error": 1}', json_pages[0][:-3], "[]"]
                ):
                    self.add(
                        "reference_pages",
                        f"reference/{entity}/pulled={pulled_at}/page-{page_no:04}.json",
                        body,
                    )
        for folder in (
            "tenant_users/pulled=1999-x",
            "tenant_users",
            "other/pulled=2027",
        ):
            self.add(
                "reference_pages",
                f"reference/{folder}/page-0000.json",
                '{"users": [{}]}',
            )

    def user(self, user_id):
        roles = [
            {
                self.pick("siteId", "siteLuid"): self.pick(*SITES, SITES[0], ""),
                "siteRole": self.pick(*ROLES),
            }
            for _ in range(3)
        ]
        return {
            self.pick("userId", "userId", "userLuid"): user_id,
            "userName": self.pick(*TEXTS),
            "numberOfSiteRoles": self.pick(*NUMBERS),
            "linkRoles": self.pick([{"linkId": "l"}], [], None),
            "siteRoles": self.pick(
                roles, roles, roles, [None, 3, *roles], [], [3], None, "x"
            ),
        }

    def drop_folder(self):
        for index, day in enumerate(DAYS):
            booked_at = pa.array([time(day), time(DAYS[0]), None], TIME)
            parquet = parquet_bytes(
                amount=self.pick([1, 2, 3], [1.5, None, 2.0]),
                entryId=[1, 1, 2],
                bookedAt=booked_at,
            )
            csv_text = f'note,bookedAt,amount,entryId\r\n" a,""b""\\\n",{day}T02:00:00+01:00,7,3\r\n,soon,,\r\n'
            files = {
                ".parquet": parquet,
                ".csv": csv_text.encode(),
                ".csv.bak": csv_text.encode(),
                "/deep.parquet": parquet,
            }
            files |= {
                "-cut.parquet": parquet[:-5],
                "-short.csv": f"{csv_text}1,2\r\n".encode(),
            }
            for suffix, content in files.items():
                self.add(
                    "folder_files",
                    f"external/charges/{index}{suffix}",
                    time(day),
                    content,
                )

    def mappings(self):
        field_specs = {
            ("security_trail", "Login"): [
                ("DateTime", "timestamp"),
                (None, "$eventType"),
                ("bool", "mfaUsed"),
            ],
            ("security_trail", "permission_change"): [
                ("datetime", "eventTime"),
                ("x", " "),
                ("bool", "grant.allowed"),
            ],
            ("job_timings", "background_job"): [
                ("INT64", "duration"),
                ("float", "duration"),
                ("int", "$eventType"),
            ],
            ("job_timings", "flow_run"): [("int", None)],
            ("content", "content_change"): [
                ("str", "item.tags.0"),
                ("double", "item.size"),
                ("int", "item"),
            ],
            ("content", " View "): [("str", "id")],
        }
        for (name, event_type), fields in field_specs.items():
            for field_no, (field_type, source) in enumerate(fields, 1):
                self.add(
                    "field_mappings",
                    name,
                    event_type,
                    f"field {field_no}",
                    field_type,
                    field_no,
                    source,
                )

    def strays(self):
        timestamp = time("2026-10-06T23:30")
        time_partition = "y=2026/m=10/d=06/h=23"
        for path in (
            None,
            "",
            "/",
            f"/etc/{time_partition}/eventType=tenant_login/a.txt",
            f"a/../{time_partition}/entityType=tasks/b",
        ):
            for site, dataset in (
                (SITES[0], "activitylog"),
                (None, "activitylog"),
                (SITES[0], "snapshots"),
            ):
                self.add("source_listing", path, site, dataset, None, timestamp)
        for site, dataset, type_partition in (
            (SITES[0], "activitylog", "eventType=Login"),
            (None, "activitylog", "eventType=tenant_login"),
            (SITES[0], "snapshots", "entityType=tasks"),
        ):
            self.add(
                "source_listing",
                f"siteLuid={site or ''}/{time_partition}/{type_partition}/never-delivered",
                site,
                dataset,
                1,
                timestamp,
            )
        self.add(
            "activity_lines",
            f"../{time_partition}/eventType=View/up.txt",
            1,
            None,
            timestamp,
            "{}",
        )
        page_path = "reference/tenant_sites/page-0001.json"
        for path in (
            f"eventType=Login/{time_partition}/.a.crc",
            "a.txt.part",
            "b.parquet",
            page_path,
        ):
            self.add("stored_files", path, 1, timestamp)
