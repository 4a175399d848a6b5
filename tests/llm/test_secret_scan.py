"""All credentials in this file are fake test values."""

import hashlib
import time

import pytest

from tests.llm.corpus import documents, with_clashing_columns
from tillflow.llm.queries import secret_findings
from tillflow.llm.secret_scan import (
    BASE_RULES,
    find_secrets,
    name_sensitivity,
    redact_secrets,
    scan_secrets,
)

HEX = "0123456789abcdef01"


def quoted(text):
    return [
        (secret.kind, text[secret.start : secret.end]) for secret in find_secrets(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'é😀 token = "{HEX}"', [("assign", f'token = "{HEX}'), ("hex", HEX)]),
        ("API_KEY:abcdefghijkl.", [("assign", "API_KEY:abcdefghijkl.")]),
        ("AKIAMADEUPFORTESTS AKIAMADEUPFORTEST", [("access", "AKIAMADEUPFORTESTS")]),
        (f"x{HEX[:16]}x {HEX[:15]} {HEX.upper()}", [("hex", HEX[:16])]),
        ("to\N{KELVIN SIGN}en=abcdefghijklm", []),
    ],
)
def test_base_patterns(text, expected):
    assert [
        (kind, value) for kind, value in quoted(text) if kind in BASE_RULES
    ] == expected


@pytest.mark.parametrize(
    "text",
    [
        "db_pass = 'x7!pQ#r2'",
        'String dbPassword = "x7!pQ#r2";',
        '{"user": "kim", "clientSecret": "x7!pQ#r2"}',
        "login:\n  pwd: x7!pQ#r2\n  port: 5432",
        "export SIGNING_KEY=x7!pQ#r2",
        'config["passphrase"] = b"x7!pQ#r2"',
        "'password' => 'x7!pQ#r2',",
        "authToken := `x7!pQ#r2`",
        'password: str = """x7!pQ#r2"""',
        "<db><password>x7!pQ#r2</password></db>",
        'conn = "Server=db;Pwd=x7!pQ#r2;Port=1"',
        '#define WIFI_PASS "x7!pQ#r2"',
        'pwd = (\n    "x7!pQ#r2"\n)',
        "env:\n- name: DB_PASSWORD\n  value: x7!pQ#r2\n- name: HOST\n  value: db-7.example",
        '<add key="SmtpPassword" value="x7!pQ#r2"/>',
        "<name>store.secret.key</name>\n<value>x7!pQ#r2</value>",
        'user, pwd = "administrator-1", "x7!pQ#r2"',
        'connect(\n    user, pwd="x7!pQ#r2", port=5432\n)',
        'const pwd = process.env.DB_PWD || "x7!pQ#r2";',
        "DATABASE_URL=postgres://kim:x7!pQ#r2@db.example:5432/shop",
        "define( 'DB_PASSWORD', 'x7!pQ#r2' );",
        'settings.setProperty("mail.password", "x7!pQ#r2");',
        'login = os.getenv("DB_PWD", "x7!pQ#r2")',
        'source.setUser("administrator-1").setPassword("x7!pQ#r2");',
        "backup --verbose --api-key x7!pQ#r2 --host db-7.example",
        "FROM base\nENV DB_PASSWORD x7!pQ#r2",
    ],
)
def test_detects_literals_across_syntaxes(text):
    assert quoted(text) == [("literal", "x7!pQ#r2")]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('private_key = """x7!pQ\nr2#Lm"""\nother = "a"', ["x7!pQ\nr2#Lm"]),
        (
            "tls:\n  private_key: |-\n    x7!pQ\n    r2#Lm\n  port: 443",
            ["x7!pQ\n    r2#Lm"],
        ),
        (
            'pwd = ("x7!pQ"\n       "r2#Lm" +\n       "k9")\n"other"',
            ["x7!pQ", "r2#Lm", "k9"],
        ),
    ],
)
def test_detects_multiline_literals(text, expected):
    assert quoted(text) == [("literal", value) for value in expected]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            'a = "x7!pQ"\nb = "r2#Lm"\nc = "other"\nd = a\ndb_pass = d + b',
            ["x7!pQ", "r2#Lm"],
        ),
        ('v1 = "old-one-1"\nv1 = "new-one-2"\npwd = v1\nv1 = "later-3"', ["new-one-2"]),
        ('BASE=x7!pQ#r2\nDB_PWD="${BASE}"', ["x7!pQ#r2"]),
        ('s = "x7!p"\ns += "Q#r2"\npassphrase = s', ["x7!p", "Q#r2"]),
        ('S=x7!p\nS+=Q#r2\nlogin --password "$S"', ["x7!p", "Q#r2"]),
        ("$a = 'x7!p'; $b = 'Q#r2'; $pwd = $a . $b;", ["x7!p", "Q#r2"]),
        ('String p = "x7!pQ#r2"; source.setPassword(p);', ["x7!pQ#r2"]),
        ('p = "x7!pQ#r2"\nurl = f"mysql://kim:{p}@db.example"', ["x7!pQ#r2"]),
        ('p = "x7!pQ#r2"\nsettings.get("p", None)\npwd = p', ["x7!pQ#r2"]),
    ],
)
def test_constants_propagate_to_sensitive_names(text, expected):
    assert quoted(text) == [("propagated", value) for value in expected]


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "x7!pQ#r2"',
        'if password == "x7!pQ#r2": pass',
        'pwd = getenv("DB_PWD")',
        'pwd = "${DB_PWD}"; pass = "<your pass>"; secret = "********"',
        'password_file = "/etc/app/pw1"',
        'monkey = "x7!pQ#r2"; sort_key = "name_1"',
        'Token: "#d0d0d0", key_class = "org.example.Int64Key"',
        "The secret: patience. Nothing more.",
        'name: password\nkind: column\nvalue: "x7!pQ#r2"',
        "pwd = 'never closed\nx7!pQ#r2'",
        'vault.getSecret("prod/db-7"); keyring.set_password("service-7", user, typed)',
        "https://db.example:8443/kim@home and ftp://user:password@host",
        "Use the --password option, or --token-file /etc/app/t1.",
    ],
)
def test_benign_text_has_no_findings(text):
    assert quoted(text) == []


def test_name_sensitivity_depends_on_component_words():
    assert name_sensitivity("AWSAccessKey") > name_sensitivity("cache.key") > 0
    assert name_sensitivity("access_token") > name_sensitivity("token_pattern")
    assert name_sensitivity("tokenizer") == 0


@pytest.mark.parametrize(
    "unit",
    [
        *[
            "a=",
            "a:",
            'a="',
            "pwd = pwd + pwd\n",
            "<a>",
            "a = 'b=c' + ",
            " a: |\n",
            'a=("',
        ],
        *[
            'a="""\n',
            "a,b=",
            "a,b = 1,2\n",
            "://a:",
            "--a",
            "--a b",
            "setA",
            'setA("',
            "ENV ",
        ],
    ],
)
def test_very_long_repetitive_text_takes_linear_time(unit):
    text, start = unit * 40_000 + "\n\npwd = 'x7!pQ#r2'", time.process_time()
    assert quoted(text)[-1] == ("literal", "x7!pQ#r2")
    assert time.process_time() - start < 10


def test_handles_null_empty_and_duplicate_rows(spark):
    texts = [None, "", "clean", *[f"ü token={HEX}, pwd='x7!pQ#r2'."] * 2]
    docs = with_clashing_columns(documents(spark, texts, [0, None, 2, 3, 3]))
    assert sorted(len(row.secrets) for row in scan_secrets(docs).collect()) == [
        0,
        0,
        0,
        4,
        4,
    ]
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.orderBy("text").collect()] == [
        *texts[:3],
        *["ü token=[SECRET], pwd='[SECRET]'."] * 2,
    ]
    assert not any(row.secrets for row in scan_secrets(redacted).collect())
    assert scan_secrets(documents(spark, [])).count() == 0


def test_report_hashes_base_findings_and_lists_all_findings(spark, tmp_path):
    docs = documents(spark, [f"😀 token={HEX} AKIAMADEUPFORTESTS", None])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    secret_row, null_row = (
        secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    base_hash = hashlib.sha256(b"assign:2:26,hex:8:26,access:27:45").hexdigest()
    assert secret_row[1:6] == (
        1,
        1,
        1,
        base_hash,
        "assign:2:26,hex:8:26,literal:8:26,access:27:45",
    )
    assert secret_row.value_spans.startswith("assign:8:26,")
    assert null_row[1:] == (0, 0, 0, hashlib.sha256().hexdigest(), "", "")
