"""Validation rules for access keys, chassis numbers and destinations."""

from pyspark.sql import Column
from pyspark.sql.functions import length, trim, when

from billstrata.functions.text import is_all_zeros, is_digits, match_key

ACCESS_KEY_DIGITS = 44
CHASSIS_LENGTH = 17
TAX_NUMBER_DIGITS = 14

# (start position, length) of the issuance month in an access key and of the model year in a chassis number.
ACCESS_KEY_MONTH_SPAN = (3, 4)
CHASSIS_MODEL_YEAR_SPAN = (10, 1)

# Party codes of the company's own yards. Invoices shipped to them are stock transfers, not sales.
INTERNAL_DESTINATIONS = ("CBYDBR08", "CBYDBR0K", "CBYDBR70")


def has_valid_access_key() -> Column:
    """Check whether the fiscal access key is well-formed. The all-zeros placeholder passes."""
    return is_digits("chave_de_acesso", ACCESS_KEY_DIGITS)


def has_non_placeholder_access_key() -> Column:
    return has_valid_access_key() & ~is_all_zeros("chave_de_acesso")


def has_full_length_chassis() -> Column:
    """Check whether the chassis number has the expected length. The all-zeros placeholder passes."""
    return length(trim("chassis_serial_number")).eqNullSafe(CHASSIS_LENGTH)


def has_non_placeholder_chassis() -> Column:
    return has_full_length_chassis() & ~is_all_zeros("chassis_serial_number")


def chassis_key() -> Column:
    """Return the normalized chassis number, the key that identifies a vehicle."""
    return match_key("chassis_serial_number")


def is_internal(party_code: Column | str = "ship_to_party_code") -> Column:
    """Check whether the party code belongs to one of the company's own yards. Null if the code is null."""
    return match_key(party_code).isin(*INTERNAL_DESTINATIONS)


def chassis_origin() -> Column:
    """Return 'Importado' if the chassis number starts with an ASCII letter, 'Nacional' if with a digit, else null."""
    first_char = trim("chassis_serial_number").substr(1, 1)
    is_letter = first_char.between("A", "Z") | first_char.between("a", "z")
    return when(is_letter, "Importado").when(first_char.between("0", "9"), "Nacional")
