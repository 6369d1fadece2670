from itertools import product

from tallymap.operators.fuzzy_addresses import find_fuzzy_matches
from tests.support import geocoder_hit, municipality, place, table
from tests.test_data_movement import total


def test_unmatched_address_signatures_are_not_broadcast(spark, configure):
    # With this many empty partitions, Spark won't broadcast the few oversized blocks and tries the other join side.
    configure({"spark.sql.shuffle.partitions": "64"})
    streets = [
        f"AVENIDA CENTRAL {''.join(letters)}" for letters in product("ABCDE", repeat=3)
    ]
    matches_df = find_fuzzy_matches(
        table(
            spark,
            "places",
            [place(None, None, address=f"{street}XY") for street in streets],
        ),
        table(
            spark,
            "gazetteer",
            [geocoder_hit(f"{street}, Vila - QA") for street in streets],
        ),
        table(spark, "municipalities", [municipality()]),
        crowd=50,
    )
    assert matches_df.count() == len(streets)
    assert total(matches_df, "BroadcastExchange", "numOutputRows") < 10 * len(streets)
