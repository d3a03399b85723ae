"""Pseudonymize personal data with format-preserving surrogates, using only DataFrame functions.

Each surrogate is generated character by character from a keyed hash of the entity, preserving its
script, punctuation and pattern of digits, vowels and consonants. Corpus-wide collision checks
ensure that an entity has the same surrogate everywhere, that no two entities share a surrogate,
and that no surrogate is a real value from the corpus. Surrogates cannot be reproduced without the
key.
"""

import hmac
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    get,
    inline_outer,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    upper,
    when,
    xxhash64,
)

from wardmill.llm.batches import sanitize_text
from wardmill.llm.expressions import let
from wardmill.llm.joins import broadcast_if_small
from wardmill.llm.personal_data import (
    GENDERED_ENDING,
    GIVEN_NAMES,
    extract_digits,
    luhn_remainder,
    mentions,
)
from wardmill.operators.groups import union_all
from wardmill.operators.skew import lookup
from wardmill.session import materialize

# Each character is replaced using the alphabet of the first matching character class.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    (r"[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    (r"[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхш"),
    (r"[αάεέηήιίοόυύωώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجحدرسعفقكلمن"),
    (r"\p{IsHebrew}", "בגדזחלמנסקרשת"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴明华文林山"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)

# After this many collisions, the format is considered exhausted and the surrogate is lengthened.
MAX_FORMAT_PRESERVING_ATTEMPTS = 6


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` with surrogates and add ``n_replaced``, the mention count.

    Replaces email addresses, phone, card and social security numbers, IPv4 addresses and names
    throughout the text, regardless of length. Null text and text without mentions are unchanged.
    All rows are kept, including those with null or duplicate ids, and empty input returns no rows.
    Other columns are preserved, but an existing ``n_replaced`` is overwritten. Intermediate files
    in the shared directory contain the original personal data.
    """
    # The id spreads duplicate texts across tasks, and the hash distinguishes rows with the same id.
    row_key = struct(col("doc_id").alias("id"), xxhash64("text").alias("hash"))
    texts = docs.select(row_key.alias("row_key"), sanitize_text())
    # Use an outer explode: an inner one adds a non-empty filter that would scan each text twice.
    detected = texts.select("row_key", inline_outer(let(col("text"), mentions)))
    detected = materialize(detected.where("kind IS NOT NULL"), "mentions")

    surrogates = assign_surrogates(detected.where("kind != 'given_name'"), key)
    edit = struct("start", "end", _match_mention_format(key).alias("replacement"))
    edits = (
        lookup(detected, surrogates, ["kind", "identity"], ["row_key", "start"])
        .groupBy("row_key")
        .agg(sort_array(collect_set(edit)).alias("edits"))
    )
    edits = broadcast_if_small(
        materialize(edits, "edits"), octet_length(to_json("edits")) + 64
    )
    rows = docs.drop("n_replaced").select(
        struct("*").alias("row"), row_key.alias("row_key")
    )
    edited = let(
        sanitize_text("row.text").cast("binary"),
        lambda raw: _apply_edits(raw, col("edits")),
    )
    text = when(col("edits").isNull(), col("row.text")).otherwise(edited)
    n_replaced = coalesce(array_size("edits"), lit(0)).cast("long").alias("n_replaced")
    return (
        rows.join(edits, "row_key", "left")
        .select(col("row").withField("text", text).alias("row"), n_replaced)
        .select("row.*", "n_replaced")
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct ``kind`` and ``identity`` a ``surrogate``, unique within its kind.

    An entity is retried if its candidate collides with a real value or an assigned surrogate. If
    several entities generate the same candidate in one attempt, the lowest identity gets it.
    """
    pending = materialize(entities.select("kind", "identity").distinct(), "entities")
    reserved = pending.withColumnRenamed("identity", "surrogate")
    n_pending, assigned = pending.count(), []
    for attempt in count():
        new_assignments = (
            pending.withColumn("surrogate", _generate_surrogate(key, attempt))
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("identity").alias("identity"))
        )
        assigned.append(materialize(new_assignments, "surrogates"))
        n_pending -= assigned[-1].count()
        if not n_pending:
            return union_all(assigned)
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
        pending = materialize(
            pending.join(assigned[-1], ["kind", "identity"], "anti"), "entities"
        )


def given_name_cycle(key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of each given-name list, so no name maps to itself."""
    cycle = {}
    for names in GIVEN_NAMES.values():
        ordered = sorted(names.split(), key=lambda name: _derive_subkey(key, name))
        cycle.update(zip(ordered, ordered[1:] + ordered[:1]))
    return cycle


def _derive_subkey(key: str, purpose: str) -> str:
    return hmac.new(key.encode(), purpose.encode(), "sha256").hexdigest()


def _keyed_hash(key: str, purpose: str, value: Column) -> Column:
    return sha2(concat(lit(_derive_subkey(key, purpose)), sha2(value, 256)), 256)


def _generate_surrogate(key: str, attempt: int) -> Column:
    """Generate a candidate surrogate from the ``kind`` and ``identity`` columns."""
    kind, identity = col("kind"), col("identity")
    pad_count = max(0, attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS)

    def generate_for_kind(seed: Column) -> Column:
        local_part = substring_index(identity, "@", 1)
        padding = when(kind.isin("email", "surname"), "ta" * pad_count).otherwise(
            "0" * pad_count
        )
        return when(
            kind == "ipv4", _generate_ip_address(identity, seed, pad_count > 0)
        ).otherwise(
            let(
                _scramble_text(concat(local_part, padding), seed),
                lambda x: apply_format(x, seed),
            )
        )

    def apply_format(scrambled: Column, seed: Column) -> Column:
        rest = substr(scrambled, lit(2))
        issuer_and_account = concat(
            substring(identity, 1, 2), substr(scrambled, lit(4))
        )
        check_digit = (10 - luhn_remainder(concat(issuer_and_account, lit("0")))) % 10
        # Seed the domain separately so addresses from one organization still share a domain.
        domain = substring_index(identity, "@", -1)
        host, suffix = (
            regexp_extract(domain, r"(.*)(\..*)", group) for group in (1, 2)
        )
        host = let(
            _keyed_hash(key, "domain", domain),
            lambda host_seed: _scramble_text(host, host_seed),
        )
        return (
            when(kind == "email", concat(scrambled, lit("@"), host, suffix))
            .when(
                kind == "card", concat(issuer_and_account, check_digit.cast("string"))
            )
            .when(
                kind == "phone", concat(_pick_character("23456789", seed, lit(0)), rest)
            )
            .when(kind == "ssn", concat(_pick_character("1234578", seed, lit(0)), rest))
            .otherwise(scrambled)
        )

    return let(
        _keyed_hash(key, f"attempt {attempt}", concat_ws(":", kind, identity)),
        generate_for_kind,
    )


def _pick_character(alphabet: str, seed: Column, index: Column) -> Column:
    position = pmod(xxhash64(seed, index), len(alphabet)) + 1
    return lit(alphabet).substr(position.cast("int"), lit(1))


def _scramble_text(text: Column, seed: Column) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        choices = [
            when(character.rlike(pattern), _pick_character(alphabet, seed, index))
            for pattern, alphabet in ALPHABETS
        ]
        return coalesce(*choices, character)

    return array_join(transform(split(text, ""), replace_character), "")


def _generate_ip_address(address: Column, seed: Column, is_exhausted: bool) -> Column:
    """Generate an IPv4 address with the same number of digits per octet.

    Falls back to the IPv6 documentation range once those addresses are exhausted.
    """
    if is_exhausted:
        groups = [substring(seed, start, 4) for start in (1, 5, 9, 13)]
        return concat_ws(":", lit("2001:db8:"), *groups)

    def generate_octet(digits: Column, index: Column) -> Column:
        low, high = (
            element_at(lit([1, 10, 100, 255]), length(digits) + i) for i in (0, 1)
        )
        return (low + pmod(xxhash64(seed, index), high - low)).cast("string")

    return array_join(transform(split(address, r"\."), generate_octet), ".")


def _match_mention_format(key: str) -> Column:
    """Format the surrogate with the mention's separators, capitalization and gendered suffix."""
    kind = col("kind")
    value = col("value")
    surrogate = col("surrogate")
    identity_length = length("identity")

    def replace_digit(character: Column, index: Column) -> Column:
        position = (
            identity_length + 1 - length(extract_digits(substr(value, index + 1)))
        )
        is_replaced = character.rlike(r"\d") & (position > 0)
        return when(is_replaced, surrogate.substr(position, lit(1))).otherwise(
            character
        )

    def match_case(character: Column, index: Column) -> Column:
        is_upper = value.substr(index + 1, lit(1)).rlike(r"\p{Lu}")
        return when(is_upper, upper(character)).otherwise(character)

    formatted_number = array_join(transform(split(value, ""), replace_digit), "")
    cased_text = array_join(transform(split(surrogate, ""), match_case), "")
    given_names = ",".join(
        f"{name}:{new_name}" for name, new_name in given_name_cycle(key).items()
    )
    return (
        when(kind == "given_name", str_to_map(lit(given_names))[value])
        .when(
            kind == "surname",
            concat(cased_text, regexp_extract(value, GENDERED_ENDING, 0)),
        )
        .when(kind.isin("email", "ipv4"), cased_text)
        .otherwise(concat(formatted_number, substr(surrogate, identity_length + 1)))
    )


def _apply_edits(text_bytes: Column, edits: Column) -> Column:
    """Apply edits by byte offset, so each slice avoids scanning the preceding text."""

    def build_segment(edit: Column, index: Column) -> Column:
        prev_end = coalesce(get(edits, index - 1)["end"], lit(0))
        prefix = text_bytes.substr(prev_end + 1, edit["start"] - prev_end).cast(
            "string"
        )
        return concat(prefix, edit["replacement"])

    tail = substr(text_bytes, element_at(edits, -1)["end"] + 1).cast("string")
    return concat(array_join(transform(edits, build_segment), ""), tail)
