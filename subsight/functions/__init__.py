"""Column expressions shared by the operators: validity tiers, status and
tag predicates, exact money conversion and UTC calendar helpers."""
