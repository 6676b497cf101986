"""Reference implementations that compute each query's expected rows in a method of the same name."""

import hashlib
import re
from collections import Counter, defaultdict
from functools import cached_property
from itertools import combinations

from tests.brute_force import graphs
from tests.brute_force.packages import (
    WHITESPACE,
    File,
    normalize_name,
    redact,
    redact_and_count,
    unzip,
)
from tests.support import run_sql_query, stored_rows, collect_tuples

MODULE_TYPES = ("v", "p", "fn", "if", "tf", "tr")


def values(row, *columns):
    return tuple(row[column] for column in columns)


def project_fields(project):
    return values(project, "instance_id", "project_id", "folder_name", "name")


def step_key(job, step):
    return job["instance_id"], job["job_id"], step["step_id"]


def object_key(row, id_column="object_id"):
    return values(row, "instance_id", "database_id", id_column)


def parse_argument(command_tail):
    command_tail = command_tail.lstrip(" ")
    for open_quote, close_quote in (('"\\"', '\\"'), ('"', '"')):
        if command_tail.startswith(open_quote):
            argument, terminator, _ = command_tail.removeprefix(open_quote).partition(
                close_quote
            )
            return argument if terminator else ""
    return re.split(f"[{WHITESPACE}]", command_tail)[0]


class SnapshotInputs:
    """Input rows from a snapshot folder and derived data shared by multiple queries."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, table_name):
        return stored_rows(self.folder, table_name)

    def stated(self, query_name, *columns):
        return collect_tuples(run_sql_query(self.folder, query_name), *columns)

    @cached_property
    def stored_files(self):
        content_by_key = {
            (
                row["instance_id"],
                row["store"],
                f"{row['folder'] or ''}\\{row['name']}",
            ): row["content"]
            for row in self.rows("package_files")
        }
        return [File(*key, content) for key, content in content_by_key.items()]

    @cached_property
    def projects(self):
        """Return (project, archive members or None, artifacts) for each project."""
        result = []
        for project in self.rows("etl_projects"):
            members = unzip(project["archive"])
            files = [
                File(
                    project["instance_id"],
                    "catalog",
                    f"{project['folder_name']}\\{project['name']}\\{name}",
                    content,
                )
                for name, content in (members or {}).items()
                if normalize_name(name).endswith((".dtsx", ".params"))
                and not {"/", "\\"} & set(name)
            ]
            result.append((project, members, [file for file in files if file.text]))
        return result

    @cached_property
    def artifacts(self):
        deployed_files = [file for *_, files in self.projects for file in files]
        return [file for file in self.stored_files if file.text] + deployed_files

    @cached_property
    def packages(self):
        return [file for file in self.artifacts if file.is_package]

    @cached_property
    def scanned_files(self):
        roots = defaultdict(tuple)
        for instance_id, root in self.stated("scan_roots", "instance_id", "root"):
            roots[instance_id] += (normalize_name(root) + "\\",)
        return [
            file
            for file in self.artifacts
            if file.origin == "disk"
            and normalize_name(file.path).startswith(roots[file.instance_id])
            and normalize_name(file.path).endswith((".dtsx", ".dtsconfig", ".params"))
        ]

    @cached_property
    def steps(self):
        return [
            (job, step)
            for job in self.rows("agent_jobs")
            for step in job["steps"] or []
        ]

    @cached_property
    def modules(self):
        return [
            row
            for row in self.rows("db_objects")
            if normalize_name(row["type"]) in MODULE_TYPES
        ]

    @cached_property
    def object_names(self):
        return {object_key(row): row["name"] for row in self.rows("db_objects")}

    @cached_property
    def object_edges(self):
        resolved = (
            row
            for row in self.rows("db_dependencies")
            if row["referenced_id"] is not None
        )
        return {
            (object_key(row, "referencing_id"), object_key(row, "referenced_id"))
            for row in resolved
        }

    def per_package(self, extract_rows):
        return [
            (*file.key, *row) for file in self.packages for row in extract_rows(file)
        ]


class ExpectedResults(SnapshotInputs):
    def package_nodes(self):
        return self.per_package(File.nodes)

    def package_connections(self):
        return self.per_package(File.connections)

    def package_embedded_sql(self):
        return self.per_package(File.embedded_sql)

    def package_cdata_sql(self):
        return self.per_package(File.cdata_sql)

    def package_scripts(self):
        return self.per_package(File.scripts)

    def package_dataflows(self):
        return self.per_package(File.components)

    def package_table_lineage(self):
        pair_counts = Counter(
            pair for file in self.packages for pair in file.table_pairs()
        )
        return [(*pair, count) for pair, count in pair_counts.items()]

    def lineage_stages(self):
        edges = {
            (row[:3], row[3:6])
            for row in self.package_table_lineage()
            if all(row) and row[:3] != row[3:6]
        }
        return [
            (*node, depth, *(root or [None] * 3))
            for node, (depth, root) in graphs.find_nearest_roots(edges).items()
        ]

    def duplicate_packages(self):
        keys_by_fingerprint = defaultdict(list)
        for file in self.packages:
            keys_by_fingerprint[file.fingerprint].append(file.key)
        for fingerprint, keys in keys_by_fingerprint.items():
            for key in keys if len(keys) > 1 else []:
                yield *key, fingerprint, len(keys), len(
                    {other[0] for other in keys}
                ), key == min(keys)

    def redact_artifacts(self):
        return [(*file.key, *redact_and_count(file.text)) for file in self.artifacts]

    def secret_exposure(self):
        records = [
            (row["instance_id"], "module", row["definition"]) for row in self.modules
        ]
        records += [
            (job["instance_id"], "job_step", step["command"])
            for job, step in self.steps
        ]
        records += [
            (file.instance_id, "artifact", file.text) for file in self.artifacts
        ]
        for row in self.rows("sql_instances"):
            variables = [
                var
                for environment in row["environments"] or []
                for var in environment["variables"] or []
            ]
            records += [
                (row["instance_id"], "variable", var["value"])
                for var in variables
                if not var["sensitive"]
            ]
        for row in self.rows("etl_projects"):
            non_sensitive = [
                param for param in row["parameters"] or [] if not param["sensitive"]
            ]
            records += [
                (row["instance_id"], "parameter", param["design_default_value"])
                for param in non_sensitive
            ]
        scanned_counts = Counter(
            record[:2] for record in records if record[2] is not None
        )
        exposed_counts = Counter(
            record[:2] for record in records if redact(record[2]) != record[2]
        )
        return [
            (*key, count, exposed_counts[key]) for key, count in scanned_counts.items()
        ]

    def stream_package_intake(self):
        for file in self.stored_files:
            status_checks = {
                "unreadable": file.content is None,
                "empty": not file.text,
                "other": not file.is_package,
                "malformed": not file.ids,
                "parsed": True,
            }
            yield *file.key, next(
                filter(status_checks.get, status_checks)
            ), file.fingerprint, len(file.ids) or None

    def export_catalog_projects(self):
        for project, members, files in self.projects:
            status = (
                "missing"
                if project["archive"] is None
                else "unreadable" if members is None else "exported"
            )
            sizes = [len(content) for content in (members or {}).values()]
            n_packages = sum(file.is_package for file in files)
            n_parsed = sum(bool(file.ids) for file in files)
            yield *project_fields(project), status, len(sizes), sum(
                sizes
            ), n_packages, len(files) - n_packages, n_parsed

    def project_list(self):
        return [row[:7] for row in self.export_catalog_projects()]

    def unexported_packages(self):
        for project, members, _ in self.projects:
            for package in (project["packages"] or []) if members is None else []:
                metadata = values(
                    package,
                    "name",
                    "package_format_version",
                    "version_build",
                    "description",
                )
                yield *project_fields(project), *metadata

    def export_legacy_packages(self):
        files = {
            (file.instance_id, file.path): file
            for file in self.stored_files
            if file.origin == "legacy"
        }
        return [
            (*row, redact(files[row[:2]].text), bool(files[row[:2]].ids))
            for row in self.stated("legacy_inventory")
        ]

    def export_disk_files(self):
        for file in self.scanned_files:
            path_fields = (
                file.path,
                re.sub(r"^[A-Za-z]:\\", "", file.path),
                normalize_name(file.path).rpartition(".")[2],
            )
            is_parsed = bool(file.ids) if file.is_package else None
            yield file.instance_id, *path_fields, len(file.content), redact(
                file.text
            ), is_parsed

    def scan_configs(self):
        for file in self.artifacts:
            *folders, name = normalize_name(file.path).split("\\")
            in_install_dir = folders[:3] == [
                "c:",
                "program files",
                "microsoft sql server",
            ] and folders[4:5] == ["dts"]
            in_scan_dir = file.origin == "disk" and (
                in_install_dir or folders[:3] == ["c:", "programdata", "ssis"]
            )
            keyword_match = re.search("ssis|dts|connectionstring", file.text.lower())
            if (
                in_scan_dir
                and name.endswith((".dtsconfig", ".config"))
                and keyword_match
            ):
                yield file.instance_id, file.path, file.export_name, len(
                    file.content
                ), redact(file.text)

    def export_etl(self):
        counts = Counter((row[0], "config") for row in self.scan_configs())
        for file in [
            file for file in self.artifacts if file.origin != "disk"
        ] + self.scanned_files:
            counts[file.instance_id, "artifact"] += 1
            counts[file.instance_id, "package"] += file.is_package
            counts[file.instance_id, "unparsed"] += file.is_package and not file.ids
            counts.update((file.instance_id, kind) for kind, *_ in file.documents())
        kinds = (
            "artifact",
            "package",
            "unparsed",
            "sql",
            "connections",
            "dataflows",
            "scripts",
            "config",
        )
        for row in self.rows("sql_instances"):
            yield row["instance_id"], *(
                counts[row["instance_id"], kind] for kind in kinds
            )

    def collect_estate(self):
        scope_counts = Counter(self.stated("collected_places", "instance_id", "level"))
        report_row_counts = Counter()
        for instance_id, count in self.stated(
            "collect_metadata", "instance_id", "row_count"
        ):
            report_row_counts[instance_id] += count
        for row, (instance_id, n_artifacts, n_packages, *_) in zip(
            self.rows("sql_instances"), self.export_etl()
        ):
            n_databases = scope_counts[instance_id, 1]
            n_schemas = scope_counts[instance_id, 2]
            report_totals = (
                5 + 4 * n_databases + 14 * n_schemas,
                report_row_counts[instance_id],
            )
            yield instance_id, row[
                "server_name"
            ], n_databases, n_schemas, *report_totals, n_artifacts, n_packages

    def tsql_job_script(self):
        positions, separator = Counter(), "-- " + "=" * 44
        for job, step in sorted(
            self.steps,
            key=lambda pair: (
                normalize_name(pair[0]["name"]),
                pair[0]["job_id"],
                pair[1]["step_id"],
            ),
        ):
            command = step["command"] or ""
            if (
                normalize_name(step["subsystem"]) == "tsql"
                and len(command.rstrip(" ")) > 10
            ):
                positions[job["instance_id"]] += 1
                single_line = re.sub("[\r\n]", " ", command).strip(WHITESPACE)
                header = (
                    f"-- Job: {job['name'].strip(WHITESPACE)}",
                    f"-- Step: {(step['step_name'] or '').strip(WHITESPACE)}",
                )
                block = "\r\n".join(
                    [separator, *header, separator, redact(single_line)]
                )
                yield *step_key(job, step), positions[
                    job["instance_id"]
                ], command, single_line, block

    def job_package_links(self):
        paths = defaultdict(list)
        for file in self.packages:
            paths[file.instance_id, file.origin, normalize_name(file.path)].append(
                file.path
            )
        for job, step in self.steps:
            switch = re.search(
                "/(file|sql|isserver) ", step["command"] or "", re.IGNORECASE
            )
            raw_path = switch and parse_argument(step["command"][switch.end() :])
            if raw_path and normalize_name(step["subsystem"]) in (
                "ssis",
                "cmdexec",
                "powershell",
            ):
                origin = {"file": "disk", "sql": "legacy", "isserver": "catalog"}[
                    switch[1].lower()
                ]
                legacy_prefix = "\\" if raw_path.count("\\") > 1 else ""
                prefix = {"disk": "", "catalog": "\\ssisdb\\", "legacy": legacy_prefix}[
                    origin
                ]
                path = min(
                    paths[
                        job["instance_id"],
                        origin,
                        normalize_name(raw_path).removeprefix(prefix),
                    ],
                    default=None,
                )
                yield *step_key(job, step), job["name"], job[
                    "enabled"
                ], origin, raw_path, path

    def unused_packages(self):
        callers = defaultdict(dict)
        for (
            instance_id,
            job_id,
            _,
            _,
            enabled,
            origin,
            _,
            path,
        ) in self.job_package_links():
            callers[instance_id, origin, path][job_id] = enabled
        executed = {
            (
                row["instance_id"],
                "catalog",
                normalize_name(
                    "\\".join(
                        values(row, "folder_name", "project_name", "package_name")
                    )
                ),
            )
            for row in self.rows("etl_executions")
        }
        for file in self.packages:
            if (
                not any(callers[file.key].values())
                and (file.instance_id, file.origin, normalize_name(file.path))
                not in executed
            ):
                yield *file.key, len(callers[file.key]), len(file.content)

    def change_impact(self):
        for node, distances in graphs.compute_distances(
            {(target, source) for source, target in self.object_edges}
        ).items():
            if depths := [depth for depth in distances.values() if depth]:
                yield *node, self.object_names.get(node), depths.count(1), len(
                    depths
                ), max(depths)

    def dependency_cycles(self):
        for node, component in graphs.find_cycles(self.object_edges).items():
            yield *node, self.object_names.get(node), min(component)[2], len(component)

    def table_load_order(self):
        objects = self.stated(
            "scoped_objects",
            "instance_id",
            "database_id",
            "object_id",
            "schema_name",
            "name",
            "kind",
        )
        tables = {row[:3]: row[3:5] for row in objects if row[5] == "U"}
        foreign_keys = (
            row
            for row in self.rows("db_objects")
            if normalize_name(row["type"]) == "f" and not row["is_disabled"]
        )
        edges = {
            (
                object_key(row, "parent_object_id"),
                object_key(row, "referenced_object_id"),
            )
            for row in foreign_keys
        }
        edges = {
            (child, parent)
            for child, parent in edges
            if child != parent and {child, parent} <= tables.keys()
        }
        return [
            (*node, *tables[node], *layer)
            for node, layer in graphs.compute_layers(tables, edges).items()
        ]

    def effective_roles(self):
        edges = {
            ((*scope, member_id, member_name), (*scope, role_id, role_name))
            for *scope, role_id, member_id, role_name, member_name, _ in self.stated(
                "role_members"
            )
        }
        for member, distances in graphs.compute_distances(edges).items():
            yield from (
                (*member[:4], role[3], member[4], role[4], depth)
                for role, depth in distances.items()
                if depth
            )

    def migration_groups(self):
        names = {
            row[:2]: row[2]
            for row in self.stated(
                "collected_databases", "instance_id", "database_id", "name"
            )
        }
        edge_columns = (
            "instance_id",
            "database_id",
            "target_instance_id",
            "target_database_id",
        )
        edges = {
            (row[:2], row[2:])
            for row in self.stated("resolve_dependencies", *edge_columns)
        }
        components = graphs.components(
            {edge for edge in edges if set(edge) <= names.keys()}
        )
        for database, name in names.items():
            component = components.get(database, {database})
            yield *database, name, *min(component), len(component), len(
                {instance_id for instance_id, _ in component}
            )

    def near_duplicate_modules(self):
        text_counts = Counter(
            " ".join(re.findall("[A-Za-z0-9_]+", row["definition"] or "")).lower()
            for row in self.modules
        )
        shingle_sets = sorted(
            (
                hashlib.sha256(text.encode()).hexdigest(),
                count,
                set(zip(words, words[1:], words[2:])),
            )
            for text, count in text_counts.items()
            if len(words := text.split()) >= 3
        )
        for (fingerprint_a, count_a, shingles_a), (
            fingerprint_b,
            count_b,
            shingles_b,
        ) in combinations(shingle_sets, 2):
            intersection_size = len(shingles_a & shingles_b)
            union_size = len(shingles_a) + len(shingles_b) - intersection_size
            if 5 * intersection_size >= 4 * union_size:
                yield fingerprint_a, fingerprint_b, intersection_size / union_size, count_a, count_b
