"""Jobs over a folder of tables: each reads its inputs, runs operators and
returns a DataFrame (and writes its tables to new locations where it must)."""
