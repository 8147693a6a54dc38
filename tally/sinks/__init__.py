"""Writers: tab-separated text, word-statistics text, Avro and JSON pairs, one
file per blob, and tables updated part by part."""
