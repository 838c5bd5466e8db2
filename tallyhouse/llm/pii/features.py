"""Feature extraction for PII candidates, based on their format and surrounding context."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.pii.patterns import (
    PII_KINDS,
    VALID_IPV4,
    extract_digits,
    passes_luhn,
)

# Cue words that precede each PII kind, in English, French, German and Spanish.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "client", "server", "address", "adresse"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "carte",
        "karte",
        "kreditkarte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "téléphone",
        "telefon",
        "handy",
        "teléfono",
        "móvil",
    ),
    "national_id": ("ssn", "social security", "taxpayer", "national id"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}

# Words before or after a number that indicate it is not PII.
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "release",
    "build",
    "section",
    "serial",
    "tracking",
    "sku",
    "part",
    "ticket",
    "total",
    "price",
    "population",
    "timestamp",
    "date",
    "pages",
    "commande",
    "facture",
    "rechnung",
    "pedido",
)
UNITS = (
    "usd",
    "eur",
    "dollars",
    "euros",
    "people",
    "views",
    "bytes",
    "km",
    "kg",
    "ms",
    "units",
)

_FORMAT_PATTERNS = {
    "has_plus": r"\+",
    "has_brackets": r"[(\[]",
    "has_space": " ",
    "has_dash": "-",
    "has_letters": r"\p{L}",
    "leading_zero": r"^\(?0",
    "card_issuer": "^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "dialling_format": r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}$",
    "national_id_format": r"^(?!000|666|9)\d{3}-\d{2}-\d{4}$",
    "valid_ipv4": VALID_IPV4,
    "ipv6_format": "::|(?::.*){7}",
    "ends_in_domain": r"(?i)(?:\.|dot[\])]? ?)\p{L}{2,6}$",
    "spelled_dot": r"(?i)[ \[(]dot[ \])]",
    "date_format": r"^(?:(?:19|20)\d\d[./-]\d\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)",
    "amount_format": r"^(?:[1-9]\d{0,2}(?:[ .]\d{3})+|\d+\.\d+)$",
}


def feature_vector(match: Column) -> Column:
    """Build an array of small integer features for a match from :func:`~tallyhouse.llm.pii.patterns.find_matches`."""
    kind, value, before, after = (
        match[name] for name in ("kind", "value", "before", "after")
    )
    digit_groups = F.regexp_extract_all(value, F.lit("[0-9]+"), 0)
    features = [
        *(kind == name for name in PII_KINDS),
        *(value.rlike(regex) for regex in _FORMAT_PATTERNS.values()),
        F.length(value),
        F.length(extract_digits(value)),
        F.size(digit_groups),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        (kind == "card") & passes_luhn(value),
        (kind == "iban") & _passes_mod_97(value),
        F.coalesce(
            *(
                F.when(kind == name, before.rlike(_preceding_cue_pattern(words)))
                for name, words in CUES.items()
            )
        ),
        before.rlike(_preceding_cue_pattern(NON_PII_CUES)),
        before.rlike(r"(?:[\p{L}\p{N}#$€£]|\p{N}[.,:/-])\z"),
        after.rlike(r"^(?:[\p{L}\p{N}%]|[.,/-]\p{N})"),
        after.rlike(rf"(?i)^ ?(?:{'|'.join(UNITS)})\b"),
    ]
    return F.array(*(feature.cast("int") for feature in features))


def _preceding_cue_pattern(words: tuple[str, ...]) -> str:
    """Build a regex that matches any of ``words`` on the last line of the context, provided no digit follows it."""
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})[^\d\n]*\z"


def _passes_mod_97(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum, moving the country code and check digits to the end and mapping A to 10."""
    characters = F.regexp_extract_all(
        F.concat(value.substr(5, 64), value.substr(1, 4)), F.lit("[0-9A-Z]"), 0
    )
    numbers = F.transform(characters, lambda char: F.conv(char, 36, 10).cast("int"))
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
        )
        == 1
    )
