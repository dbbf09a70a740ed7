"""Tests for secret detection and redaction. All credentials in this module are fake."""

from __future__ import annotations

import ast
import hashlib
import random
import re
import time

import pytest

from martkit.llm import queries
from martkit.llm.assignments import lex_assignments
from martkit.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.compare import assert_rows, collect_rows
from tests.llm.documents import documents, edge_case_rows

HEX = "0123456789abcdef01234567"
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


def detected_secrets(text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in find_secrets(text)]


def pattern_spans(text: str, group: int = 1) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each secret value, or for each full regex match if `group` is 0."""
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (kind, m)
        for kind, regex, min_len in rules
        for m in re.finditer(regex, text)
        if len(m[1]) >= min_len
    ]
    return sorted(
        ((kind, *m.span(group)) for kind, m in matches), key=lambda span: span[1]
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        (f'😀 TOKEN = "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        (f"x{ACCESS_KEY}y {ACCESS_KEY[:-1]} {HEX[1:]}", [("access", ACCESS_KEY)]),
        ("token=token: abcdefg", []),
        ("ſecret=abcdefg", []),
    ],
)
def test_detects_fixed_patterns(text, expected):
    assert detected_secrets(text) == expected


@pytest.mark.parametrize(
    "text, literals",
    [
        ('db_pwd: str = "p@ss W0rd!"', ["p@ss W0rd!"]),
        ("config['signingKey'] = 'k9!x-Qz'", ["k9!x-Qz"]),
        ('{"client_secret_value": "a\\"b9$c"}', ['a\\"b9$c']),
        ("'passphrase' => 'Corr3ct!'; authKey := `Zx9#1`", ["Corr3ct!", "Zx9#1"]),
        ("<password>Hunter#22</password>", ["Hunter#22"]),
        ("run --password Xy7!abcd --user ann", ["Xy7!abcd"]),
        ("ENV DB_PASS s3cr3t!x", ["s3cr3t!x"]),
        (
            "define('DB_PASSWORD', 'q1!w2'); user.setPassword(\"e3#r4\")",
            ["q1!w2", "e3#r4"],
        ),
        ("postgres://ann:pa55!word@db.example/x", ["pa55!word"]),
        ("Authorization: Bearer eyJh.9x8Y-z", ["eyJh.9x8Y-z"]),
        (
            'a = "Zq8"\nb = a\nother = "Unused9!"\nself.pwd = b + "w!4x"',
            ["Zq8", "w!4x"],
        ),
        ('PART=k3y!9\nexport ACCESS_KEY="${PART}-x7"', ["k3y!9", "-x7"]),
        (
            'url = os.getenv("DB_PASSWORD", "Fa11!back"); mode = env.get("MODE", "Fast#1")',
            ["Fa11!back"],
        ),
        (
            "- name: DB_PASSWORD\n  value: Kub3!pw\n- name: REGION\n  value: Eu#West1",
            ["Kub3!pw"],
        ),
        (
            '<add key="SigningKey" value="Xm1!cfg"/> {"Name":"pwd","Value":"Js0n!pw"}',
            ["Xm1!cfg", "Js0n!pw"],
        ),
        (
            "tls:\n  private_key: |\n    MIIE+x9/Qa\n    Zk3+Lm==\n  Owner9",
            ["MIIE+x9/Qa\n    Zk3+Lm=="],
        ),
        ("passphrase: >-\r\n  Long!Phr4se\r\nuser: ann", ["Long!Phr4se"]),
        ("secrets.ini: |\n  db_pwd = In!ner9\n  host = Db#1.example", ["In!ner9"]),
        ('password = "correct horse battery staple"', ["correct horse battery staple"]),
        ('pwd = "Ab9!" "xyzQ7#"', ["Ab9!", "xyzQ7#"]),
        ('db_password = (  # rotated\n    "Ab9!xyzQ"\n)\n"Next9!line"', ["Ab9!xyzQ"]),
        ('user,pwd = "annie","Ab9!xyz"', ["Ab9!xyz"]),
        ('Then set, pwd, user = "Ab9!xyz", "annie"', ["Ab9!xyz"]),
        ('const [pwd, port] = ["Ab9!xyz", 80]', ["Ab9!xyz"]),
        (
            'f(x=a, pwd="Ab9!xyz", b)\ng(\n  a, pwd="Cd8!xyz", auth="Ef7!xyz")',
            ["Ab9!xyz", "Cd8!xyz", "Ef7!xyz"],
        ),
        ('options = (pwd="Ab9!xyz")', ["Ab9!xyz"]),
        ('pwd = "%Tr0ub4dor!"; pwd = "%DB_PWD%"; pwd = "%(value)s"', ["%Tr0ub4dor!"]),
        ("pwd: |\n  Ask your administrator", []),
        ('v = "Old9!pass"\nv = read()\npwd = v', []),
        (
            'pwd = os.environ["DB"]; pwd = get_it(); pwd = "${PWD_FROM_VAULT}"; pwd == "Abc123!"',
            [],
        ),
        ('pwd = "changeme"; pwd = "********"; pwd = ""; pwd = None', []),
        ('password_file = "/run/Key9"; tokenizer = "Bpe50k"; bypass = "Route66!"', []),
        ("The secret: none. Her pass: Alpine views, and the key: patience.", []),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, literals):
    assert [
        value for kind, value in detected_secrets(text) if kind == "literal"
    ] == literals


def generate_source(rng: random.Random) -> str:
    """Generate Python assignments of literals, earlier variables and their concatenations, with varied syntax."""
    defined_names, statements = [], []

    def gen_str() -> str:
        quote = rng.choice(['"', "'", '"""'])
        return (
            rng.choice(["", "r"])
            + quote
            + "".join(rng.choices("aZ9!% #,+)", k=rng.randint(1, 6)))
            + quote
        )

    def gen_expr(depth: int = 2) -> str:
        if not depth or rng.random() < 0.3:
            adjacent = [
                f"{gen_str()} {gen_str()}",
                f"{gen_str()} \\\n  {gen_str()}",
                f"({gen_str()}\n {gen_str()})",
            ]
            return rng.choice([gen_str(), *adjacent, *defined_names[-2:]])
        template = rng.choice(
            ["{} + {}", "({})", "(  # a note\n    {}\n    + {}\n)", "({}) + ({})"]
        )
        return template.format(gen_expr(depth - 1), gen_expr(depth - 1))

    for i in range(12):
        names = [f"v{i}_{j}" for j in range(rng.choice([1, 1, 2, 3]))]
        simple = ["{} = {}", "{}={}", "{}: str = {}"]
        unpacking = ["{} = {}", "{} = ({})", "({}) = {}", "[{}] = [{}]"]
        template = rng.choice(unpacking if len(names) > 1 else simple)
        statements.append(
            template.format(
                rng.choice([",", ", "]).join(names),
                ", ".join(gen_expr() for _ in names),
            )
        )
        defined_names += names
    return "\n".join(statements)


def parsed_values(source: str) -> dict[str, str]:
    def evaluate(node: ast.expr) -> str:
        if isinstance(node, ast.BinOp):
            return evaluate(node.left) + evaluate(node.right)
        return values[node.id] if isinstance(node, ast.Name) else node.value

    values = {}
    for statement in ast.parse(source).body:
        target = (
            statement.targets[0]
            if isinstance(statement, ast.Assign)
            else statement.target
        )
        names, nodes = (
            getattr(side, "elts", [side]) for side in (target, statement.value)
        )
        values |= {
            name.id: evaluate(node) for name, node in zip(names, nodes, strict=True)
        }
    return values


def test_lexer_matches_python_parser():
    for seed in range(300):
        source, values = generate_source(random.Random(seed)), {}
        for name, terms in lex_assignments(source):
            values[name] = "".join(
                values.get(term.variable, source[term.start : term.end])
                for term in terms
            )
        assert values == parsed_values(source), source


@pytest.mark.parametrize(
    "unit",
    [
        *(
            "a=",
            "a",
            'x="',
            "a:b ",
            "--a",
            "a = a + a\n",
            "<a>",
            "://a:",
            'x="""',
            "a.",
            "x=y+",
            " a: |\n",
            "name: a ",
        ),
        *("a,", "a=(", "a,b=", '"x=" ', "# a=(\n", "a=( # ", "a,b=c,", "a=(b:"),
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets("a='Ab9!'\n" + unit * 40_000 + " pwd=a")
    assert time.process_time() - start_time < 10


def test_scan_and_redact_handle_edge_cases(odd_docs, no_docs):
    actual = [
        (row.doc_id, [span[:3] for span in row.spans])
        for row in scan_secrets(odd_docs).collect()
    ]
    assert_rows(
        actual,
        [(doc_id, pattern_spans(text or "")) for doc_id, text, _ in edge_case_rows()],
    )
    redacted_df = redact_secrets(odd_docs)
    expected = [
        (row[0], row[1] and row[1].replace("Tr0ub4dor3", "[REDACTED]"), *row[2:])
        for row in collect_rows(odd_docs)
    ]
    assert redacted_df.dtypes == odd_docs.dtypes
    assert_rows(redacted_df, expected)
    assert scan_secrets(no_docs).count() == redact_secrets(no_docs).count() == 0


def test_overlapping_secrets_are_fully_redacted_with_one_mask(spark):
    docs_df = documents(spark, [(1, f"{HEX} é token={HEX}.tail and pwd='a!B2c'")])
    (row,) = redact_secrets(docs_df).collect()
    assert row.text == "[REDACTED] é token=[REDACTED] and pwd='[REDACTED]'"
    assert row.n_chars == len(row.text) and detected_secrets(row.text) == []


def test_secret_report_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        spans = pattern_spans(text, group=0)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(queries.build_secret_report(spark, sample_dir), expected)


def test_secret_report_sorts_full_matches_by_start_offset(spark, tmp_path):
    texts = [
        f'😀 TOKEN = "{HEX}"',
        f"{HEX}api_key:{ACCESS_KEY} pwd='a!B2c'",
        "token=short",
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    doc0_spans = "assign:2:35,hex:11:35"
    doc1_spans = "hex:0:25,assign:24:52,access:32:52"
    digests = [
        hashlib.sha256(serialized.encode()).hexdigest()
        for serialized in (doc0_spans, doc1_spans, "")
    ]
    expected = [
        (0, 1, 0, 1, digests[0], doc0_spans),
        (1, 1, 1, 1, digests[1], f"{doc1_spans},literal:58:63"),
    ]
    expected += [(doc_id, 0, 0, 0, digests[2], "") for doc_id in (2, 3)]
    assert_rows(queries.build_secret_report(spark, str(tmp_path)), expected)
