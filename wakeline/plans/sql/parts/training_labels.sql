SELECT * FROM ${labels} WHERE type IN ('拖网', '围网', '刺网')
