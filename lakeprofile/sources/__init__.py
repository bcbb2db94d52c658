"""Lake listings, Avro input and text exports of profile results."""
