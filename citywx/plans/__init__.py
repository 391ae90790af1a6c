"""Jobs that compose readers, operators and writers into runnable units."""
