"""Column expressions shared by the operators. All run inside the JVM except
:func:`ridelake.functions.text.ascii_fold`, an Arrow-batched pandas UDF."""
