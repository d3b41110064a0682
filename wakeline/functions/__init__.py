"""Native column expressions. Arguments are column names or SQL expressions; all work in ANSI mode."""
