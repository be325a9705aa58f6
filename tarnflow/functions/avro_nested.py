"""Row-by-row decoder for nested Avro records, used when ``spark-avro`` is unavailable.

The schema is parsed JSON in which every type is a union or an object, with named types inlined.
The module imports nothing from this package, so that Spark can serialize it with the task.
"""

import struct

FIXED_WIDTH = {"float": "<f", "double": "<d"}


class MessageDecoder:
    def __init__(self, data):
        self.data, self.at = data, 0

    def take(self, size):
        if not 0 <= size <= len(self.data) - self.at:
            raise ValueError("the record ends early")
        self.at += size
        return self.data[self.at - size : self.at]

    def integer(self, bits=64):
        zigzag = 0
        for shift in range(0, bits, 7):
            (octet,) = self.take(1)
            zigzag |= (octet & 0x7F) << shift
            if octet < 0x80 and not zigzag >> bits:
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise ValueError("the number is too long")

    def choice(self, options, index):
        if not 0 <= index < len(options):
            raise ValueError("there is no such branch or symbol")
        return options[index]

    def entries(self):
        """Yield before each array or map entry. A negative block count is followed by the block size in bytes."""
        while count := self.integer():
            if count < 0:
                self.integer()
            yield from range(abs(count))

    def union(self, branches):
        selected_branch = self.choice(branches, self.integer())
        value = self.value(selected_branch)
        non_null = [branch for branch in branches if branch["type"] != "null"]
        return (
            value
            if value is None or len(non_null) == 1
            else {f"member{non_null.index(selected_branch)}": value}
        )

    def value(self, schema):
        if isinstance(schema, list):
            return self.union(schema)
        match kind := schema["type"]:
            case "int" | "long":
                return self.integer(32 if kind == "int" else 64)
            case "null":
                return None
            case "string":
                return self.take(self.integer()).decode()
            case "record":
                return {
                    field["name"]: self.value(field["type"])
                    for field in schema["fields"]
                }
            case "array":
                return [self.value(schema["items"]) for _ in self.entries()]
            case "map":
                return {
                    self.take(self.integer()).decode(): self.value(schema["values"])
                    for _ in self.entries()
                }
            case "enum":
                return self.choice(schema["symbols"], self.integer())
            case "boolean":
                return self.choice((False, True), *self.take(1))
            case "bytes" | "fixed":
                return self.take(schema.get("size") or self.integer())
        return struct.unpack(
            FIXED_WIDTH[kind], self.take(struct.calcsize(FIXED_WIDTH[kind]))
        )[0]


def read_record(data, schema):
    """Decode the record at the start of ``data``, or return ``None`` if it is missing, truncated or malformed."""
    try:
        return MessageDecoder(data).value(schema) if data else None
    except ValueError:
        return None
