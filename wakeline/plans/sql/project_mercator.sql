SELECT ship, seq, x, y FROM ${measured_fixes} WHERE split = 'train'
